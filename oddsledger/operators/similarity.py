"""Find correlated price series without shuffling an entire group to one task.

Series are compared within groups, such as an event or an LSH bucket. Large groups are
hash-partitioned into tiles, and each pair of tiles is a unit of work of bounded size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dayofmonth,
    explode,
    last_day,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    unix_date,
    xxhash64,
    zip_with,
)

from oddsledger.functions.batches import Batches
from oddsledger.functions.dates import date_to_month
from oddsledger.operators.components import label_components
from oddsledger.schemas import to_arrow_schema, parse_columns, to_ddl
from oddsledger.session import checkpoint, repartition_by_keys, materialize

MAX_DAYS_IN_MONTH = 31
# Series per tile, for monthly vectors and full histories respectively.
MONTH_TILE_ROWS = 32_768
HISTORY_TILE_ROWS = 256
# Probability that LSH misses a pair whose correlation is exactly at the threshold.
MISS_PROBABILITY = 0.005

_HYPERPLANE_SEED = 7
_MAX_HASH_BITS = 32
# Target series per LSH bucket, and the limit on dot products a task holds in memory at once.
_TARGET_BUCKET_ROWS = 2048
_MAX_DOT_PRODUCTS_PER_BATCH = 2_000_000
# Floating-point tolerance, so that a correlation exactly at the threshold is included.
_EPSILON = 1e-12
_TILE_PAIR_KEYS = ["low_tile", "high_tile"]
_LSH_PAIR_COLUMNS = parse_columns(
    "period string, instrument_a string, instrument_b string, correlation double"
)
_CORRELATED_PAIR_COLUMNS = parse_columns(
    """instrument_a string, instrument_b string, market_a string, market_b string,
    common_days bigint, correlation double"""
)


def build_monthly_vectors(changes: DataFrame, min_moves: int) -> DataFrame:
    """Build a mean-centred unit vector (``shape``) of daily changes per instrument and month.

    The dot product of two vectors is the Pearson correlation of their series. Missing days are
    filled with 0. Months that are constant or have fewer than ``min_moves`` non-zero changes are
    dropped.
    """
    month_end = last_day("day").alias("month_end")
    changes_by_day = map_from_entries(collect_list(struct(dayofmonth("day"), "change")))
    days = sequence(lit(1), dayofmonth("month_end"))
    series = transform(days, lambda day: coalesce(col("moves")[day], lit(0.0)))
    return (
        changes.where("change <> 0")
        .groupBy("instrument_id", "market_id", month_end)
        .agg(changes_by_day.alias("moves"), count("*").alias("move_count"))
        .where(col("move_count") >= min_moves)
        .withColumn("series", series)
        .where("array_min(series) < array_max(series)")
        .withColumn("mean", _array_sum(col("series")) / size("series"))
        .withColumn("centred", transform("series", lambda value: value - col("mean")))
        .withColumn("length", sqrt(_dot(col("centred"), col("centred"))))
        .select(
            "instrument_id",
            "market_id",
            date_to_month(col("month_end")).alias("period"),
            transform("centred", lambda value: value / col("length")).alias("shape"),
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _dot(left: Column, right: Column) -> Column:
    return _array_sum(zip_with(left, right, lambda x, y: x * y))


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding shorter months."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), MAX_DAYS_IN_MONTH))
    matrix[np.arange(MAX_DAYS_IN_MONTH) < lengths[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _replicate_to_tile_pairs(
    df: DataFrame, hash_column: str, sizes: DataFrame, keys: list[str], tile_rows: int
) -> DataFrame:
    """Split groups into tiles by ``hash_column`` and replicate each row to all pairs with its tile.

    ``sizes`` holds the row ``count`` of each group. Groups that fit in one tile are not replicated,
    and single-row groups are dropped because they have nothing to compare.
    """
    tile_count = ceil(col("count") / tile_rows)
    return (
        df.join(sizes.where("count > 1"), keys)
        .withColumn("tile", pmod(xxhash64(hash_column), tile_count))
        .withColumn("other", explode(sequence(lit(0), tile_count - 1)))
        .selectExpr(
            "*", "least(tile, other) AS low_tile", "greatest(tile, other) AS high_tile"
        )
        .drop("count", "other")
    )


def _get_tile_row_indices(tile_pair: pa.Table) -> list[np.ndarray]:
    """Return the row indices of each tile in the pair. A tile may be paired with itself."""
    tile_ids = tile_pair["tile"].to_numpy()
    return [
        np.flatnonzero(tile_ids == tile_pair[name][0].as_py())
        for name in _TILE_PAIR_KEYS
    ]


def _compute_overlap_correlations(
    changes: np.ndarray, low_rows: np.ndarray, high_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return common day counts and correlations on those days for ``low_rows`` by ``high_rows``.

    ``changes`` has one row per series, with NaN for missing days. The correlation is NaN where
    either series is constant. That check uses ranks, whose integer sums have no rounding error.
    """
    present = ~np.isnan(changes)
    low_mask = present[low_rows].astype(float)
    high_mask = present[high_rows].astype(float)
    common_days = low_mask @ high_mask.T

    def sum_over_overlap(values: np.ndarray) -> np.ndarray:
        return np.stack(
            [values[low_rows] @ high_mask.T, low_mask @ values[high_rows].T]
        )

    values = np.where(present, changes, 0.0)
    ranks = (
        np.array([np.sort(row).searchsorted(row) for row in values], float) * present
    )
    has_variance = (
        common_days * sum_over_overlap(ranks**2) > sum_over_overlap(ranks) ** 2
    ).all(axis=0)
    sums = sum_over_overlap(values)
    scaled_variances = common_days * sum_over_overlap(values**2) - sums**2
    scaled_covariance = common_days * (
        values[low_rows] @ values[high_rows].T
    ) - sums.prod(axis=0)
    return common_days, scaled_covariance / np.sqrt(
        np.where(has_variance, scaled_variances.prod(axis=0), np.nan)
    )


def _correlate_tile_pair(tile_pair: pa.Table, min_days: int) -> pa.Table:
    series = tile_pair["series"].combine_chunks()
    flat_days, flat_changes = (field.to_numpy() for field in series.flatten().flatten())
    unique_days, day_indices = np.unique(flat_days, return_inverse=True)
    changes = np.full((len(series), len(unique_days)), np.nan)
    changes[series.value_parent_indices().to_numpy(), day_indices] = flat_changes

    low_rows, high_rows = _get_tile_row_indices(tile_pair)
    common_days, correlation = _compute_overlap_correlations(
        changes, low_rows, high_rows
    )
    instruments, markets = (
        tile_pair[name].to_numpy() for name in ("instrument_id", "market_id")
    )
    is_eligible = (common_days >= min_days) & (
        markets[low_rows, None] != markets[high_rows]
    )
    rows, columns = np.nonzero(
        np.triu(is_eligible) if np.array_equal(low_rows, high_rows) else is_eligible
    )
    pair_indices = np.stack([low_rows[rows], high_rows[columns]])
    a, b = np.where(
        instruments[pair_indices[0]] < instruments[pair_indices[1]],
        pair_indices,
        pair_indices[::-1],
    )
    metric_columns = [
        common_days[rows, columns].astype(np.int64),
        pa.array(correlation[rows, columns], from_pandas=True),
    ]
    id_columns = [instruments[a], instruments[b], markets[a], markets[b]]
    return pa.table(
        id_columns + metric_columns, schema=to_arrow_schema(_CORRELATED_PAIR_COLUMNS)
    )


def correlate_within_groups(
    changes: DataFrame,
    groups: DataFrame,
    min_days: int,
    tile_rows: int = HISTORY_TILE_ROWS,
) -> DataFrame:
    """Correlate the daily ``changes`` of instruments in the same group but different markets.

    ``groups`` has distinct rows of ``instrument_id`` and ``group``. A pair needs at least
    ``min_days`` days in common. Each history is shuffled as one array, bounded by the number of
    calendar days. Each tile pair takes a few matrix multiplications, so only the output pairs are
    materialized as rows.
    """
    series = collect_list(struct(unix_date("day").alias("day"), "change"))
    histories = (
        changes.groupBy("instrument_id", "market_id")
        .agg(series.alias("series"))
        .where(size("series") >= min_days)
    )
    sizes = groups.groupBy("group").count()
    tiles = _replicate_to_tile_pairs(
        groups, "instrument_id", sizes, ["group"], tile_rows
    )

    def correlate(tile_pair: pa.Table) -> pa.Table:
        return _correlate_tile_pair(tile_pair, min_days)

    pairs = (
        repartition_by_keys(
            tiles.join(histories, "instrument_id"), "group", *_TILE_PAIR_KEYS
        )
        .groupBy("group", *_TILE_PAIR_KEYS)
        .applyInArrow(correlate, to_ddl(_CORRELATED_PAIR_COLUMNS))
    )
    grouped_pairs = pairs.groupBy(
        "instrument_a", "instrument_b", "market_a", "market_b", "common_days"
    )
    return grouped_pairs.agg(F.max("correlation").alias("correlation"))


def _generate_hyperplanes(
    vectors: DataFrame,
    keys: list[str],
    threshold: float,
    miss_probability: float,
    tile_rows: int,
) -> np.ndarray:
    """Generate random LSH hyperplanes (Charikar, 2002) as an array of shape (band, day, plane).

    Each band splits the largest group into buckets of bounded expected size. There are enough bands
    for a pair at the threshold to share a bucket with probability at least ``1 - miss_probability``.
    """
    max_group_size = vectors.groupBy(*keys).count().agg(F.max("count")).first()[0] or 1
    num_bits = min(
        (max_group_size // min(tile_rows, _TARGET_BUCKET_ROWS)).bit_length() + 1,
        _MAX_HASH_BITS,
    )
    p_bit_differs = math.acos(threshold) / math.pi
    p_band_miss = max(
        1 - (1 - p_bit_differs) ** num_bits - p_bit_differs**num_bits, miss_probability
    )
    num_bands = math.ceil(math.log(miss_probability) / math.log(p_band_miss))
    return np.random.default_rng(_HYPERPLANE_SEED).standard_normal(
        (num_bands, MAX_DAYS_IN_MONTH, num_bits)
    )


def _compute_lsh_buckets(matrix: np.ndarray, normals: np.ndarray) -> np.ndarray:
    """Hash each vector by the signs of its projections. A vector and its negation share a bucket."""
    sign_bits = matrix @ normals > 0
    return (sign_bits != sign_bits[:, :1]) @ (1 << np.arange(normals.shape[1]))


def _assign_lsh_buckets(vectors: DataFrame, hyperplanes: np.ndarray) -> DataFrame:
    """Emit each row once per ``band`` with its ``bucket``, materialized so hashing runs only once."""

    def hash_into_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_padded_matrix(batch["shape"])
            for band, normals in enumerate(hyperplanes):
                with_band = batch.append_column("band", pa.repeat(band, batch.num_rows))
                yield with_band.append_column(
                    "bucket", pa.array(_compute_lsh_buckets(matrix, normals))
                )

    output_columns = dict(vectors.dtypes) | {"band": "bigint", "bucket": "bigint"}
    return materialize(vectors.mapInArrow(hash_into_buckets, to_ddl(output_columns)))


def _group_by_tile_pair(
    df: DataFrame, hash_column: str, keys: list[str], tile_rows: int
) -> GroupedData:
    tiled = _replicate_to_tile_pairs(
        df, hash_column, df.groupBy(*keys).count(), keys, tile_rows
    )
    return repartition_by_keys(tiled, *keys, *_TILE_PAIR_KEYS).groupBy(
        *keys, *_TILE_PAIR_KEYS
    )


def _iter_correlated_pairs(
    tile_pair: pa.Table, matrix: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (row a, row b, correlation) where ``abs(correlation) >= threshold``."""
    low_rows, high_rows = _get_tile_row_indices(tile_pair)
    is_same_tile = np.array_equal(low_rows, high_rows)
    high_vectors = matrix[high_rows]
    batch_size = _MAX_DOT_PRODUCTS_PER_BATCH // max(len(high_rows), 1) + 1
    for start in range(0, len(low_rows), batch_size):
        batch_rows = low_rows[start : start + batch_size]
        offset = start * is_same_tile
        correlations = matrix[batch_rows] @ high_vectors[offset:].T
        meets_threshold = np.abs(correlations) >= threshold - _EPSILON
        rows, columns = np.nonzero(
            np.triu(meets_threshold, 1) if is_same_tile else meets_threshold
        )
        yield batch_rows[rows], high_rows[offset + columns], correlations[rows, columns]


def find_correlated_pairs_lsh(
    vectors: DataFrame, threshold: float, tile_rows: int = _TARGET_BUCKET_ROWS * 2
) -> DataFrame:
    """Find same-month vector pairs with correlation >= ``threshold`` using random-hyperplane LSH.

    Vectors are compared exactly within each bucket, so there are no false positives and very few
    false negatives. A pair is emitted only by the first band in which it shares a bucket, so only
    final results are materialized as rows.
    """
    vectors = checkpoint(vectors)
    hyperplanes = _generate_hyperplanes(
        vectors, ["period"], threshold, MISS_PROBABILITY, tile_rows
    )
    schema = to_arrow_schema(_LSH_PAIR_COLUMNS)

    def compare_tile_pair(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile_pair = pa.Table.from_batches(batches).sort_by("instrument_id")
        matrix = _to_padded_matrix(tile_pair["shape"].combine_chunks())
        market_codes = (
            tile_pair["market_id"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        previous_buckets = [
            _compute_lsh_buckets(matrix, normals)
            for normals in hyperplanes[: tile_pair["band"][0].as_py()]
        ]
        for a, b, correlation in _iter_correlated_pairs(tile_pair, matrix, threshold):
            keep = correlation >= threshold - _EPSILON
            for labels in (market_codes, *previous_buckets):
                keep &= labels[a] != labels[b]
            id_columns = [
                tile_pair["instrument_id"].take(rows)
                for rows in np.sort([a[keep], b[keep]], 0)
            ]
            columns = [
                tile_pair["period"].take(a[keep]),
                *id_columns,
                np.minimum(correlation[keep], 1),
            ]
            yield from pa.table(columns, schema).to_batches()

    keys = ["period", "band", "bucket"]
    tile_pairs = _group_by_tile_pair(
        _assign_lsh_buckets(vectors, hyperplanes), "instrument_id", keys, tile_rows
    )
    return tile_pairs.applyInArrow(compare_tile_pair, to_ddl(_LSH_PAIR_COLUMNS))


def build_correlation_edges(
    vectors: DataFrame,
    keys: list[str],
    threshold: float,
    miss_probability: float = 0.0,
    tile_rows: int = MONTH_TILE_ROWS,
) -> DataFrame:
    """Build edges connecting markets that correlate, positively or negatively, within ``keys``.

    Identical vectors are linked directly and deduplicated before the search. Each tile pair is one
    matrix multiplication and returns a spanning forest rather than every correlated pair, which
    preserves the connected components. The search is exact by default, but quadratic in group size.
    Above roughly 300,000 series per group, it is worth accepting a small per-edge
    ``miss_probability`` so that only series in the same LSH bucket are compared.
    """

    def build_spanning_forest(tile_pair: pa.Table) -> pa.Table:
        matrix = _to_padded_matrix(tile_pair["shape"].combine_chunks())
        markets, market_codes = np.unique(
            tile_pair["market_id"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(markets))
        for a, b, _ in _iter_correlated_pairs(tile_pair, matrix, threshold):
            roots = label_components(
                len(markets), roots[market_codes[a]], roots[market_codes[b]]
            )[roots]
        is_non_root = roots != np.arange(len(markets))
        edges = {
            "market_a": markets[roots[is_non_root]],
            "market_b": markets[is_non_root],
        }
        return pa.table(
            {name: pa.array(values, pa.string()) for name, values in edges.items()}
        )

    distinct_vectors = vectors.groupBy(*keys, "shape").agg(
        F.min("market_id").alias("market_id")
    )
    identical_vector_edges = (
        distinct_vectors.withColumnRenamed("market_id", "market_a")
        .join(vectors.withColumnRenamed("market_id", "market_b"), [*keys, "shape"])
        .where("market_a <> market_b")
        .select("market_a", "market_b")
    )
    if miss_probability > 0:
        hyperplanes = _generate_hyperplanes(
            distinct_vectors, keys, threshold, miss_probability, tile_rows
        )
        distinct_vectors = _assign_lsh_buckets(distinct_vectors, hyperplanes)
        keys = [*keys, "band", "bucket"]
    tile_pairs = _group_by_tile_pair(distinct_vectors, "shape", keys, tile_rows)
    return tile_pairs.applyInArrow(
        build_spanning_forest, "market_a string, market_b string"
    ).union(identical_vector_edges)
