"""Ordered per-key computations that stay parallel under key skew.

A standard window sorts each key in a single task. These operators count the rows per key first.
Regular keys use a standard window; hot keys, with more rows than ``rows_per_task``, are
range-partitioned into slices that exchange only boundary data. Both paths give the same results.
Keys must not be null.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from oddsledger.session import (
    checkpoint,
    rows_per_task,
    repartition_by_keys,
    materialize,
)

SeriesSummarizer = Callable[[Iterator[pd.DataFrame]], Mapping[str, object] | None]

_SUMMARIES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Accumulator:
    """An aggregate and a function that merges it with the nullable result of preceding rows."""

    aggregate: Callable[[Column], Column]
    extend: Callable[[Column, Column], Column]


RUNNING_SUM = Accumulator(
    F.sum, lambda current, preceding: coalesce(current + preceding, current, preceding)
)
RUNNING_MAX = Accumulator(F.max, greatest)


def _split_hot_keys(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[str],
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the regular-key rows and the hot-key rows (or None) with an ordered ``_slice`` ID."""
    max_rows = rows_per_task(df.sparkSession)
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    hot_key_counts = sizes.where(col("count") > max_rows)
    if hot_key_counts.isEmpty():
        return df, None
    hot_key_counts = materialize(hot_key_counts.distinct())
    slice_count = math.ceil(hot_key_counts.agg(F.sum("count")).first()[0] / max_rows)
    hot_keys = hot_key_counts.select(*keys)
    hot_rows = df.join(hot_keys, keys, "left_semi").repartitionByRange(
        slice_count, *keys, *order_by
    )
    # Range boundaries are sampled, so checkpoint the slices to keep them stable across both reads.
    slices = checkpoint(hot_rows.withColumn("_slice", spark_partition_id()))
    return df.join(hot_keys, keys, "left_anti"), slices


def cumulative_window(
    keys: Sequence[str], order_by: Sequence[str], inclusive: bool = True
) -> WindowSpec:
    """Return a window over each key's preceding rows, plus the current row if ``inclusive``."""
    end = Window.currentRow if inclusive else -1
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, end)
    )


def _accumulate_over_slices(
    slices: DataFrame,
    keys: list[str],
    order_by: Sequence[str],
    column: str,
    accumulator: Accumulator,
    inclusive: bool = True,
) -> DataFrame:
    slice_key = [*keys, "_slice"]
    agg_expr = accumulator.aggregate(col(column))
    preceding = agg_expr.over(
        cumulative_window(keys, ["_slice"], inclusive=False)
    ).alias("_earlier")
    slice_prefixes = (
        slices.groupBy(*slice_key)
        .agg(agg_expr.alias(column))
        .select(*slice_key, preceding)
    )
    return (
        slices.withColumn(
            column, agg_expr.over(cumulative_window(slice_key, order_by, inclusive))
        )
        .join(slice_prefixes, slice_key)
        .withColumn(column, accumulator.extend(col(column), col("_earlier")))
        .drop("_slice", "_earlier")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[str],
    column: str,
    accumulator: Accumulator,
    inclusive: bool = True,
) -> DataFrame:
    """Replace ``column`` with its running aggregate per key, with the current row if ``inclusive``."""
    regular_rows, slices = _split_hot_keys(df, keys, order_by)
    running_value = accumulator.aggregate(col(column)).over(
        cumulative_window(keys, order_by, inclusive)
    )
    result = regular_rows.withColumn(column, running_value)
    if slices is None:
        return result
    return result.unionByName(
        _accumulate_over_slices(slices, keys, order_by, column, accumulator, inclusive)
    )


def apply_bounded_window(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[str],
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    before: int,
    after: int = 0,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``window_fn(df, window)``, which reads at most ``before`` rows back and ``after`` ahead.

    The rows of a hot key are numbered and split into blocks. Each block is padded with boundary
    rows from adjacent blocks, which are dropped after the computation. To skip the counting pass,
    provide ``sizes`` with the key columns and an upper bound on each key's rows as ``count``.
    """
    regular_rows, slices = _split_hot_keys(df, keys, order_by, sizes)
    result = window_fn(regular_rows, Window.partitionBy(*keys).orderBy(*order_by))
    if slices is None:
        return result
    block_size = max(rows_per_task(df.sparkSession), before, after)
    row_number = col("_row")
    numbered = _accumulate_over_slices(
        slices.withColumn("_row", lit(1)), keys, order_by, "_row", RUNNING_SUM
    )
    block_ids = sequence(
        floor((row_number - after) / block_size),
        floor((row_number + before) / block_size),
    )
    blocks = window_fn(
        numbered.withColumn("_block", explode(block_ids)),
        Window.partitionBy(*keys, "_block").orderBy("_row"),
    )
    unpadded = blocks.where(col("_block") == floor(row_number / block_size))
    return result.unionByName(unpadded.drop("_row", "_block"))


def _iter_series_batches(
    pdfs: Iterable[pd.DataFrame], key: str, max_rows: int
) -> Iterator[tuple[str, Iterator[pd.DataFrame]]]:
    """Yield each key with its rows in batches of at most ``max_rows``. Input must be key-sorted."""
    keyed_batches = (
        (key_value, rows.iloc[start : start + max_rows])
        for pdf in pdfs
        for key_value, rows in pdf.groupby(key, sort=False)
        for start in range(0, len(rows), max_rows)
    )
    for key_value, group in groupby(keyed_batches, key=itemgetter(0)):
        yield key_value, map(itemgetter(1), group)


def summarize_series(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    summarize: SeriesSummarizer,
    schema: str,
) -> DataFrame:
    """Call ``summarize`` once per key to produce one row of ``schema``, or None to skip the key.

    ``summarize`` receives the key's rows in order as an iterator of bounded batches, so no key has
    to fit in memory. Many short series share one Arrow transfer, whereas ``applyInPandas`` needs
    one per key.
    """
    max_rows = rows_per_task(df.sparkSession)

    def summarize_partition(pdfs: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries = (
            (key_value, summarize(batches))
            for key_value, batches in _iter_series_batches(pdfs, key, max_rows)
        )
        results = (
            {key: key_value, **summary}
            for key_value, summary in summaries
            if summary is not None
        )
        while chunk := list(islice(results, _SUMMARIES_PER_BATCH)):
            yield pd.DataFrame(chunk)

    sorted_df = repartition_by_keys(df, key).sortWithinPartitions(key, *order_by)
    return sorted_df.mapInPandas(
        summarize_partition, f"{key} {dict(df.dtypes)[key]}, {schema}"
    )


def exact_quantiles(
    df: DataFrame, keys: list[str], column: str, quantiles: dict[str, float]
) -> DataFrame:
    """Compute exact quantiles per key, linearly interpolated at position ``q * (n - 1)``.

    Unlike ``percentile``, this uses cumulative counts and never holds a key's values in memory.
    """
    value_counts = (
        df.dropna(subset=column)
        .groupBy(*keys, column)
        .agg(count("*").alias("_through"))
    )
    sizes = value_counts.groupBy(*keys).agg(F.sum("_through").alias("_size"))
    cumulative_counts = with_running_aggregate(
        value_counts, keys, [column], "_through", RUNNING_SUM
    ).join(sizes, keys)

    def value_at(index: Column) -> Column:
        return F.min(when(col("_through") > index, col(column)))

    def quantile(q: float) -> Column:
        position = q * (col("_size") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_counts.groupBy(*keys).agg(
        *[quantile(q).alias(name) for name, q in quantiles.items()]
    )
