"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from oddsledger.session import rows_per_task, get_task_count, tune_joins

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BITMAP_WORDS = 1 << 20


def tune_session(spark: SparkSession) -> None:
    """Enable skew join handling and small Arrow batches, unless already configured."""
    tune_joins(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    tune_session(spark)
    return spark.read.parquet(f"{directory}/{name}.parquet")


def or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses the much faster built-in ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` reuses it."""
    return transform(array(value), lambda x: func(x))[0]


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    prefix = "_"
    while any(prefix + name in existing_cols for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def null_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` with a null-safe join on ``keys``."""
    aliases = unique_column_names(df, *[f"other_{key}" for key in keys])
    value_cols = [column for column in lookup_df.columns if column not in keys]
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in zip(keys, aliases)
    ]
    renamed_df = lookup_df.withColumnsRenamed(dict(zip(keys, aliases)))
    return df.drop(*value_cols).join(renamed_df, join_conditions, how).drop(*aliases)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key definitely is not.

    The keys are broadcast as a fixed-size bitmap, so ``df`` is not shuffled. The false positive
    rate grows with the number of keys, so the first result still needs an exact join.
    """
    word_col, bits_col = unique_column_names(df, "word", "bits")
    word_idx = pmod(shiftright(xxhash64(key), 6), lit(_BITMAP_WORDS))
    mask = call_function("shiftleft", lit(1).cast("long"), xxhash64(key).bitwiseAND(63))
    bitmap_df = broadcast(
        keys_df.groupBy(word_idx.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    )
    is_set = (
        (word_idx == col(word_col))
        & (col(bits_col).bitwiseAND(mask) != 0)
        & col(key).isNotNull()
    )
    return df.join(bitmap_df, is_set, "left_semi"), df.join(
        bitmap_df, is_set, "left_anti"
    )


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudorandom number in [0, 1) that is stable across runs and retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def num_salt_buckets(spark: SparkSession, num_rows: int) -> int:
    """Return enough salt buckets for each to fit in a task, even if one key has all ``num_rows``."""
    return max(get_task_count(spark), num_rows // rows_per_task(spark) + 1)


def with_prefix_sum(
    df: DataFrame,
    totals_df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the preceding rows with the same keys.

    To avoid sending a whole key to one task, the window is ordered by the last ``order_by`` column
    only. The other order columns define buckets, each offset by the total of the buckets before it.
    ``totals_df`` must hold the sum of ``value_col`` for each combination of the keys and all but
    the last order column.
    """
    bucket_cols, (bucket_col, offset_col) = [
        *keys,
        *order_by[:-1],
    ], unique_column_names(df, "packed", f"ahead_of_{output_col}")
    # Pack the bucket into one struct with a uniform nullable type so the join and window share a shuffle.
    bucket_key = struct(*bucket_cols).cast(df.select(*bucket_cols).schema.toNullable())
    keyed_df = df.withColumn(bucket_col, bucket_key)
    if len(order_by) == 1:
        keyed_df = keyed_df.withColumn(offset_col, lit(0))
    else:
        parent_totals_df = totals_df.groupBy(*bucket_cols[:-1]).agg(
            F.sum(value_col).alias(value_col)
        )
        offsets_df = with_prefix_sum(
            totals_df, parent_totals_df, value_col, keys, order_by[:-1], offset_col
        )
        keyed_df = keyed_df.join(
            offsets_df.select(bucket_key.alias(bucket_col), offset_col),
            bucket_col,
            "left",
        )
    window = (
        Window.partitionBy(bucket_col)
        .orderBy(order_by[-1])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col(offset_col) + F.sum(value_col).over(window) - col(value_col)
    return keyed_df.withColumn(output_col, prefix_sum).drop(bucket_col, offset_col)
