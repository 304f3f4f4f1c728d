"""Build shingle sets and assign them to blocks so that any two similar sets share a block.

Blocking uses prefix filtering. The posting lists of all shingles are ordered globally, shortest
first, and each is assigned to a *block*. A set that needs T shared shingles can skip its last T - 1
lists, since any match also appears in one of the others. A set is therefore sent only to the blocks
of its short lists, and is pruned if fewer than T of its lists contain another set, which is the
case for most documents.

A list's block key is its smallest member, so the many lists of a near-duplicate cluster share a
block. The longest lists are never collected in a task. Their blocks come from a bounded lookup
table of *common* shingles.

Shingles are identified by 64-bit hashes. A set is identified by two 64-bit fingerprints, of which
only ``set_key`` is used for partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    col,
    collect_set,
    desc,
    get,
    inline,
    mode,
    sort_array,
    when,
)

from oddsledger.functions.batches import Batches
from oddsledger.llm import arrays
from oddsledger.session import materialize, get_task_count

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# These tune how posting lists are distributed and which comparisons are pruned, never the result.
_MAX_COMMON_SHINGLES = 500_000
_COMMON_SLICE_THRESHOLD = 3
_COMMON_GLOBAL_THRESHOLD = 256
_MIN_PASSIVE_LEVEL = 6
_POSTINGS_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 64
# Postings are shuffled as the low 32 bits of each shingle hash, plus run-length encoded set keys.
_HALF_HASH_DTYPE = np.dtype("<i4")
_OWNER_DTYPE = np.dtype([("set_key", "<i8"), ("count", "<i4")])


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, and row offsets. A short text is one shingle."""
    data, offsets = arrays.from_string_array(pc.ascii_lower(texts))
    starts, stops, offsets = arrays.token_spans(data, offsets)
    # Zero-pad each text to complete a short text's shingle without reading into the next text.
    padded = np.insert(
        arrays.hash_spans(data, starts, stops), offsets[1:].repeat(shingle_size - 1), 0
    )
    window_hashes = padded[: len(padded) - shingle_size + 1].copy()
    for shift in range(1, shingle_size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[shift : shift + len(window_hashes)]
    token_counts = np.diff(offsets)
    shingle_counts = np.maximum(token_counts - shingle_size + 1, token_counts > 0)
    row_starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    shingles = arrays.mix64(
        window_hashes[arrays.concat_ranges(row_starts, shingle_counts)]
    )
    return arrays.distinct_per_row(shingles, arrays.lengths_to_offsets(shingle_counts))


def fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return arrays.row_sums(shingles, offsets, np.uint64).view(np.int64)


@dataclass(frozen=True)
class CommonShingles:
    """Shingles with very long posting lists, in groups numbered from least to most frequent.

    A shingle's block key is the most common minimum shingle among the sets that contain it, so the
    shingles shared by a large near-duplicate cluster form one group.
    """

    shingles: pd.Index
    group_of: np.ndarray
    blocks: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, shingle_size: int) -> "CommonShingles":
        def count_frequent_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in arrays.slice_batches(batches):
                shingles, offsets = shingle_sets(batch["text"], shingle_size)
                codes, _ = pd.factorize(shingles)
                indices = np.flatnonzero(
                    np.bincount(codes)[codes] >= _COMMON_SLICE_THRESHOLD
                )
                min_shingles = shingles[
                    offsets[np.searchsorted(offsets, indices, "right") - 1]
                ]
                order = np.lexsort((min_shingles, shingles[indices]))
                frequent = shingles[indices][order].view(np.int64)
                min_shingles = min_shingles[order].view(np.int64)
                starts, counts = arrays.find_runs(frequent)
                columns = frequent[starts], min_shingles[starts + counts // 2], counts
                yield pa.record_batch(list(columns), ["shingle", "block", "count"])

        partial_counts = docs.select("text").mapInArrow(
            count_frequent_shingles, "shingle long, block long, count long"
        )
        aggregates = mode("block", deterministic=True).alias("block"), F.sum(
            "count"
        ).alias("count")
        total_counts = (
            partial_counts.groupBy("shingle")
            .agg(*aggregates)
            .where(col("count") >= _COMMON_GLOBAL_THRESHOLD)
        )
        table = (
            total_counts.orderBy(desc("count"), "shingle")
            .limit(_MAX_COMMON_SHINGLES)
            .toArrow()
        )
        groups = table.to_pandas().groupby("block")["count"].agg(["mean", "size"])
        groups = groups.sort_values("mean", kind="stable")
        return cls(
            pd.Index(np.asarray(table["shingle"]).view(np.uint64)),
            groups.index.get_indexer(np.asarray(table["block"])),
            groups.index.to_numpy(np.int64),
            groups["size"].to_numpy(np.int64),
        )

    def held(self, shingles: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """For each set, count the posting ``lists`` it appears in per common-shingle group."""
        lookup_indices = self.shingles.get_indexer(shingles)
        match_indices = np.flatnonzero(lookup_indices >= 0)
        row_indices = np.searchsorted(offsets, match_indices, "right") - 1
        pairs, counts = np.unique(
            row_indices << 32 | self.group_of[lookup_indices[match_indices]],
            return_counts=True,
        )
        groups = pairs & 0xFFFFFFFF
        # Start at level 64 so that these sort after all shuffled posting lists.
        fields = [64 + groups, self.blocks[groups], counts, self.sizes[groups]]
        group_counts = pa.StructArray.from_arrays(
            fields, ["level", "block", "lists", "group_size"]
        )
        return arrays.to_list_array(
            group_counts, np.searchsorted(pairs >> 32, np.arange(len(offsets)))
        )


def describe_sets(
    docs: DataFrame, shingle_size: int, common: CommonShingles
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, ``set_key``, ``set_check`` and ``common`` counts."""

    def describe_slice(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, shingle_size)
        columns = {
            "n_shingles": np.diff(offsets),
            "set_key": fingerprints(shingles, offsets),
            "set_check": fingerprints(arrays.mix64(shingles), offsets),
            "common": common.held(shingles, offsets),
        }
        return pa.record_batch(columns).to_struct_array()

    def describe_batch(texts: pa.Array) -> pa.Array:
        return arrays.map_slices(describe_slice, texts)

    schema = (
        "n_shingles long, set_key long, set_check long, "
        "common array<struct<level long, block long, lists long, group_size long>>"
    )
    with_set = docs.withColumn("set", arrow_udf(describe_batch, schema)("text"))
    return with_set.select("*", "set.*").drop("text", "set")


def clique_block_key(threshold_percent: int) -> Column:
    """Return the block key of a common-shingle group that the set almost exactly matches, or null.

    Two sets with ``a`` and ``b`` shingles of a group share at least ``a + b - group_size`` of them.
    For two sets in the same clique, this bound alone proves they meet the similarity threshold.
    """

    def matches_group(group: Column) -> Column:
        min_overlap = 2 * group["lists"] - group["group_size"]
        return (100 + threshold_percent) * min_overlap >= 2 * threshold_percent * col(
            "n_shingles"
        )

    return get(F.filter("common", matches_group), 0)["block"]


def _build_postings(
    docs: DataFrame, shingle_size: int, common: CommonShingles, num_buckets: int
) -> DataFrame:
    """Pack the uncommon shingles of each slice of texts into one row per bucket.

    The high 32 bits of a shingle hash select the bucket, and only the low 32 bits are shuffled.
    Colliding shingles share a posting list, which can add a block to a set but never remove one.
    """

    def pack_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_size)
            rare_indices = np.flatnonzero(common.shingles.get_indexer(shingles) < 0)
            bucket = ((shingles[rare_indices] >> 32) * num_buckets >> 32).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket, kind="stable")
            bucket = bucket[order].astype(np.int64)
            rare_indices = rare_indices[order]
            row_indices = arrays.offsets_to_row_indices(offsets)[rare_indices]
            run_starts, run_lengths = arrays.find_runs(
                bucket * batch.num_rows + row_indices
            )
            bucket_starts, sets_per_bucket = arrays.find_runs(bucket[run_starts])
            bucket_offsets = arrays.lengths_to_offsets(sets_per_bucket)
            set_keys = fingerprints(shingles, offsets)
            owners = np.rec.fromarrays(
                [set_keys[row_indices[run_starts]], run_lengths], _OWNER_DTYPE
            )
            half_hashes = shingles[rare_indices].astype(_HALF_HASH_DTYPE)
            columns = {
                "bucket": bucket[run_starts[bucket_starts]].astype(np.int32),
                "owners": arrays.pack(owners, bucket_offsets),
                "halves": arrays.pack(
                    half_hashes, arrays.lengths_to_offsets(run_lengths)[bucket_offsets]
                ),
            }
            yield pa.record_batch(columns)

    return docs.select("text").mapInArrow(
        pack_postings, "bucket int, owners binary, halves binary"
    )


def _count_shared_lists(bucket: pa.Table) -> pa.Table:
    """Count the posting lists each set shares with other sets in a bucket, by level and block."""
    runs, _ = arrays.unpack(bucket["owners"].combine_chunks(), _OWNER_DTYPE)
    half_hashes, _ = arrays.unpack(bucket["halves"].combine_chunks(), _HALF_HASH_DTYPE)
    owners = runs["set_key"]
    run_lengths = runs["count"]
    set_keys, first_indices, set_ids = np.unique(
        owners, return_index=True, return_inverse=True
    )
    is_first_copy = np.isin(np.arange(len(owners)), first_indices)
    postings = half_hashes[np.repeat(is_first_copy, run_lengths)].astype(np.int64)
    postings <<= 32
    postings |= np.repeat(
        set_ids[is_first_copy].astype(np.int32), run_lengths[is_first_copy]
    )
    postings.sort()

    members, shingles = postings.view("<i4").reshape(-1, 2).T
    equals_previous = np.zeros(len(postings) + 1, bool)
    equals_previous[1:-1] = shingles[1:] == shingles[:-1]
    is_shared = equals_previous[1:] | equals_previous[:-1]
    members, (starts, lengths) = members[is_shared], arrays.find_runs(
        shingles[is_shared]
    )
    shared_postings = {
        "member": members,
        "level": np.repeat(np.log2(lengths).astype(np.int8), lengths),
        "leader": np.repeat(members[starts], lengths),
    }
    grouped = pa.table(shared_postings).group_by(
        list(shared_postings), use_threads=False
    )
    member, level, min_member, count = map(
        np.asarray, grouped.aggregate([([], "count_all")]).columns
    )
    columns = set_keys[member], level.astype(np.int64), set_keys[min_member], count
    return pa.table(list(columns), ["set_key", "level", "block", "lists"])


def assign_candidate_blocks(
    docs: DataFrame,
    sets: DataFrame,
    shingle_size: int,
    threshold_percent: int,
    common: CommonShingles,
) -> DataFrame:
    """Return the distinct ``sets`` of ``docs`` that may have a match, with their ``blocks``.

    The overlap of two sets is bounded by the number of posting lists from their first shared one
    onwards. A set is ``passive`` in a block where that bound rules out a match of equal or larger
    size, so only a smaller set can match it there. Two passive sets, such as templated pages with a
    lot of unique text, therefore never need to be compared.
    """
    total_postings = sets.agg(F.sum(col("n_shingles") * col("copies"))).first()[0] or 0
    num_buckets = max(_MIN_BUCKETS, total_postings // _POSTINGS_PER_BUCKET + 1)
    # Buckets are equal in size, so tasks are balanced if each gets either one bucket or many.
    num_partitions = min(num_buckets, 8 * get_task_count(docs.sparkSession))
    postings = _build_postings(docs, shingle_size, common, num_buckets).repartitionById(
        num_partitions, "bucket"
    )
    schema = "set_key long, level long, block long, lists long"
    rare_counts = postings.groupBy("bucket").applyInArrow(_count_shared_lists, schema)
    common_counts = sets.select("set_key", inline("common")).drop("group_size")
    list_counts = (
        rare_counts.union(common_counts)
        .groupBy("set_key", "level", "block")
        .sum("lists")
    )

    longest_first = Window.partitionBy("set_key").orderBy(desc("level"), desc("block"))
    overlap_bounds = list_counts.withColumn(
        "reach", F.sum("sum(lists)").over(longest_first)
    )
    narrow_sets = sets.drop("common")
    is_in_prefix = 100 * col("reach") >= threshold_percent * col("n_shingles")
    prefixes = narrow_sets.join(overlap_bounds, "set_key").where(is_in_prefix)
    blocks = sort_array(collect_set("block"))
    can_match_same_size = (100 + threshold_percent) * col(
        "reach"
    ) >= 2 * threshold_percent * col("n_shingles")
    # For short posting lists, searching the whole block is cheaper than an active/passive split.
    active_block = when(
        can_match_same_size | (col("level") < _MIN_PASSIVE_LEVEL), col("block")
    )
    passive_blocks = array_except(blocks, collect_set(active_block)).alias("passive")
    return materialize(
        prefixes.groupBy(*narrow_sets.columns).agg(
            blocks.alias("blocks"), passive_blocks
        )
    )
