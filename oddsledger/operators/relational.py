"""Relational helpers that stay efficient under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

Keys = Sequence[str | Column]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def join_all(dfs: Iterable[DataFrame], on: str, how: str) -> DataFrame:
    return reduce(lambda left, right: left.join(right, on, how), dfs)


def union_with_label(label_column: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames that share a schema, prepending each one's name as ``label_column``."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def cluster_for_compression(df: DataFrame, cluster_by: str) -> DataFrame:
    """Sort within partitions so rows with equal ``cluster_by`` are adjacent in the next shuffle.

    Shuffle data is compressed in small blocks, so values repeated across adjacent rows compress
    well and less data is transferred.
    """
    # The no-op explode stops the optimizer from eliminating a sort that precedes a shuffle.
    sorted_df = df.sortWithinPartitions(xxhash64(cluster_by))
    return sorted_df.withColumn(cluster_by, explode(array(cluster_by)))


def rebalance(
    df: DataFrame, columns: Sequence[str], cluster_by: str | None = None
) -> DataFrame:
    """Repartition evenly by ``columns``, clustering for compression first if ``cluster_by`` is set."""
    return (df if cluster_by is None else cluster_for_compression(df, cluster_by)).hint(
        "rebalance", *columns
    )


def first_per_key(df: DataFrame, keys: Keys, order_by: Keys) -> DataFrame:
    """Return the first row for each key, according to ``order_by``.

    Spark also applies the limit before the shuffle, so a key with millions of duplicates shuffles
    only one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def latest_per_key(df: DataFrame, keys: Keys, order_by: Sequence[str]) -> DataFrame:
    return first_per_key(df, keys, [desc(name) for name in order_by])


def top_k(df: DataFrame, order_by: Keys, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Only those rows enter the global window."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).withColumn("rank", rank)


def filter_by_keys(facts: DataFrame, dimension: DataFrame, on: str) -> DataFrame:
    """Return the facts whose join key exists in ``dimension``."""
    dimension_keys = dimension.selectExpr(f"{on} AS _wanted")
    return facts.join(dimension_keys, expr(f"{on} = _wanted"), "left_semi")


def find_orphans(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Return the child rows whose non-null foreign key ``on`` has no match in ``parent``."""
    return child.filter(col(on).isNotNull()).join(parent.select(on), on, "left_anti")


def deterministic_sample(
    df: DataFrame, unique_key: str, size: int, seed: int
) -> DataFrame:
    """Return the ``size`` rows with the lowest key hash, with the exact row count as ``table_rows``.

    Only the low end of the hash range, expected to hold several times the sample size, is sorted.
    This keeps the final merge small regardless of how many tasks read the table.
    """
    hash_range = 2**62
    key_hash = pmod(xxhash64(lit(seed), unique_key), lit(hash_range))
    with_count = df.withColumn("table_rows", df.agg(count("*")).scalar())
    candidates = with_count.filter(
        key_hash / hash_range * col("table_rows") <= 4 * size + 200
    )
    return candidates.orderBy(key_hash, unique_key).limit(size)
