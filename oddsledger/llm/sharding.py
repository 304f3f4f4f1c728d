"""Balance shards by byte size with the largest differencing method of Karmarkar and Karp (1982).

Each indivisible group starts as a partial solution with one non-empty subset. The two partial
solutions with the largest load imbalance are merged, pairing the largest subset of one with the
smallest of the other, until only one remains.

Each task runs this on a bounded bucket of groups, and buckets are processed in waves. Shard loads
from earlier waves enter each bucket as an extra partial solution, so the buckets jointly offset a
group that none of them could balance alone. Oversized groups are assigned first, and a final
single-bucket wave corrects the remaining imbalance.
"""

import heapq
import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from oddsledger.llm.frames import (
    num_salt_buckets,
    or_empty,
    with_prefix_sum,
    deterministic_uniform,
    unique_column_names,
)
from oddsledger.session import repartition_by_keys, materialize

# The (load, representative member) of each non-empty subset, sorted by load in descending order.
PartialSolution = list[tuple[float, int]]


def _load_imbalance(solution: PartialSolution, num_shards: int) -> float:
    return solution[0][0] - (solution[-1][0] if len(solution) == num_shards else 0)


def _merge_partial_solutions(
    first: PartialSolution, second: PartialSolution, num_shards: int, merges: list
) -> PartialSolution:
    """Merge subsets in opposite load order, appending each (child, parent) pair to ``merges``."""
    subsets = list(first)
    for index, (load, member) in enumerate(second):
        opposite_index = num_shards - 1 - index
        if opposite_index < len(first):
            other_load, other_member = first[opposite_index]
            subsets[opposite_index] = (other_load + load, min(other_member, member))
            merges.append((max(other_member, member), min(other_member, member)))
        else:
            subsets.append((load, member))
    return sorted(subsets, reverse=True)


def largest_differencing(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Return the shard assigned to each item in ``sizes``, given the existing shard ``loads``."""
    num_shards = len(loads)
    # Ids below ``num_shards`` denote the shards themselves, so they become the subset roots.
    solutions = [sorted(zip(loads, range(num_shards)), reverse=True)]
    solutions += [[(size, member)] for member, size in enumerate(sizes, num_shards)]
    heap = [
        (-_load_imbalance(solution, num_shards), tiebreaker, solution)
        for tiebreaker, solution in enumerate(solutions)
    ]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        solution = _merge_partial_solutions(first, second, num_shards, merges)
        heapq.heappush(
            heap, (-_load_imbalance(solution, num_shards), tiebreaker, solution)
        )
    shard_ids = list(range(num_shards + len(sizes)))
    for child, parent in reversed(merges):
        shard_ids[child] = shard_ids[parent]
    return shard_ids[num_shards:]


def _split_into_waves(
    groups: DataFrame, num_shards: int, bucket_size: int
) -> list[tuple[DataFrame, int]]:
    """Return each wave's groups, with a ``bucket`` column added, and its number of buckets."""
    num_groups, total_bytes, max_bytes = groups.agg(
        count("*"), F.sum("bytes"), F.max("bytes")
    ).first()
    num_buckets = math.ceil(num_groups / bucket_size)
    if num_buckets <= 1:
        return [(groups.withColumn("bucket", lit(0)), 1)]
    # Half a bucket's bytes per shard. At most 2 * num_shards * num_buckets groups exceed this.
    size_threshold = total_bytes / (2 * num_shards * num_buckets)
    is_oversized = col("bytes") > size_threshold
    oversized_waves = (
        _split_into_waves(groups.filter(is_oversized), num_shards, bucket_size)
        if max_bytes > size_threshold
        else []
    )
    small_groups = groups.filter(~is_oversized).withColumn(
        "bucket", pmod(xxhash64("digest"), lit(num_buckets))
    )
    return [
        *oversized_waves,
        (small_groups.filter("bucket > 0"), num_buckets - 1),
        (small_groups.filter("bucket = 0"), 1),
    ]


def _placed(wave: DataFrame, loads: list[float]) -> DataFrame:
    def assign_bucket_shards(bucket: pa.Table) -> pa.Table:
        sorted_groups = bucket.select(["digest", "bytes"]).sort_by("digest")
        shard_ids = largest_differencing(sorted_groups["bytes"].to_pylist(), loads)
        return sorted_groups.append_column("shard", pa.array(shard_ids, pa.int32()))

    buckets = repartition_by_keys(wave, "bucket").groupBy("bucket")
    return materialize(
        buckets.applyInArrow(
            assign_bucket_shards, "digest binary, bytes long, shard int"
        )
    )


def _assign_group_shards(
    groups: DataFrame, num_shards: int, bucket_size: int
) -> DataFrame:
    loads, assigned_waves = [0] * num_shards, []
    for wave, num_buckets in _split_into_waves(groups, num_shards, bucket_size):
        if assigned_waves:
            for shard, load in (
                assigned_waves[-1].groupBy("shard").sum("bytes").collect()
            ):
                loads[shard] += load
        assigned_waves.append(_placed(wave, [load / num_buckets for load in loads]))
    return reduce(DataFrame.union, assigned_waves).select("digest", "shard")


def assign_shards(
    docs: DataFrame, num_shards: int, group_by: str = "text", bucket_size: int = 20_000
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, co-locating rows with the same ``group_by`` value.

    ``size`` is the UTF-8 byte length of ``text`` plus one for a separator. ``slot`` is a contiguous,
    zero-based row number within the shard, in a pseudorandom order determined by ``doc_id`` and the
    group. Each task balances about ``bucket_size`` groups at a time. A group larger than the
    average shard size gets its own shard.

    Null texts and group keys are treated as empty. Duplicate rows each get a slot, ties between
    groups are broken by digest, and empty input returns an empty DataFrame. Existing columns with
    the same name as an output column are overwritten. Texts are never truncated or split.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    digest_col, random_col, salt_col, count_col = unique_column_names(
        docs, "digest", "draw", "cell", "one"
    )
    size = octet_length(or_empty("text")).cast("long") + 1
    with_size = docs.withColumns(
        {digest_col: unhex(sha2(or_empty(group_by), 256)), "size": size}
    )
    aggregates = F.sum("size").alias("bytes"), count("*").alias("rows")
    groups = materialize(
        with_size.groupBy(col(digest_col).alias("digest")).agg(*aggregates)
    )
    num_salts = num_salt_buckets(
        docs.sparkSession, groups.agg(F.sum("rows")).first()[0] or 0
    )

    group_shards = _assign_group_shards(
        groups.drop("rows"), num_shards, max(bucket_size, 16 * num_shards)
    )
    assigned = (
        with_size.drop("shard")
        .join(group_shards.withColumnRenamed("digest", digest_col), digest_col)
        .withColumn(random_col, deterministic_uniform("doc_id", digest_col))
        .withColumns({salt_col: floor(col(random_col) * num_salts), count_col: lit(1)})
    )
    row_counts = materialize(
        assigned.groupBy("shard", salt_col).agg(F.sum(count_col).alias(count_col))
    )
    with_slot = with_prefix_sum(
        assigned, row_counts, count_col, ["shard"], [salt_col, random_col], "slot"
    )
    return with_slot.drop(digest_col, random_col, salt_col, count_col)


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write assigned rows as Parquet partitioned by ``shard``, one contiguous slot range per file."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
