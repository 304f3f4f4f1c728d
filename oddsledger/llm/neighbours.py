"""Approximate nearest neighbour search by inner product, over sharded robust-pruned graphs.

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors cause no skew.
Each shard's graph is built by one task, and the index is a table with one row per node. To search,
a task loads a shard once and streams the queries through it, and Spark merges the top results from
all shards. Each task first measures recall on a sample of queries and widens its beam until it
meets the target, so difficult vectors increase runtime rather than reduce recall.

Both functions read ``vec_id`` and ``embedding`` and ignore other columns. A row is skipped if its
id is null, or its vector is null, empty, all zeros, or contains a null or non-finite value. Rows
are deduplicated by id, keeping the smallest vector. Only vectors of equal dimension are compared.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from oddsledger.functions.batches import Batches, coalesce_batches
from oddsledger.llm import arrays
from oddsledger.llm.pruned_graph import (
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
    l2_normalize,
)
from oddsledger.session import materialize

_NUM_PROBES = 64
_EXACT_BATCH_SIZE = 256


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero).select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("dimension")
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return arrays.from_list_array(vectors)[0].reshape(len(vectors), -1)


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ids, each id's vector index, and the distinct vectors."""
    vectors, vector_indices = np.unique(
        _to_matrix(table["embedding"]), axis=0, return_inverse=True
    )
    ids = np.asarray(table["vec_id"])
    order = np.lexsort((vector_indices, ids))
    selected_rows = order[arrays.find_runs(ids[order])[0]]
    used_indices, vector_indices = np.unique(
        vector_indices[selected_rows], return_inverse=True
    )
    return ids[selected_rows], vector_indices, vectors[used_indices]


def build_index(
    df: DataFrame, shard_rows: int = 8192, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Index all valid rows. The result is a regular DataFrame that can be saved and searched later.

    Each node has a ``shard``, ``dimension`` and ``node`` index, the ``ids`` of all rows sharing its
    ``embedding``, its ``edges``, and ``is_start``. Empty input gives an empty index.
    """

    def build_shard(shard_table: pa.Table) -> pa.Table:
        ids, nodes, vectors = _deduplicate_vectors(shard_table)
        edges, entry_points = build_graph(vectors, settings)
        edge_mask = edges != NO_NODE
        node_indices = np.arange(len(vectors), dtype=np.int32)
        ids_by_node = ids[np.argsort(nodes, kind="stable")]
        columns = {
            "shard": shard_table["shard"][: len(vectors)],
            "dimension": shard_table["dimension"][: len(vectors)],
            "node": node_indices,
            "ids": arrays.to_list_array(
                ids_by_node, arrays.lengths_to_offsets(np.bincount(nodes))
            ),
            "embedding": list(vectors),
            "edges": arrays.to_list_array(
                np.int32(edges[edge_mask]), arrays.lengths_to_offsets(edge_mask.sum(1))
            ),
            "is_start": np.isin(node_indices, entry_points),
        }
        return pa.table(columns)

    valid_df = _filter_valid_vectors(df)
    num_shards = max(1, math.ceil(df.count() / shard_rows))
    shard_id = pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
    schema = (
        "shard int, dimension int, node int, ids array<long>, "
        f"embedding {dict(valid_df.dtypes)['embedding']}, edges array<int>, is_start boolean"
    )
    sharded_df = valid_df.withColumn("shard", shard_id).repartitionById(
        num_shards, "shard"
    )
    return materialize(
        sharded_df.groupBy("shard", "dimension").applyInArrow(build_shard, schema)
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute inner products left to right in float64, so equal vectors tie across shards."""
    scores = np.zeros(nodes.shape)
    for query_components, vector_components in zip(
        queries.T.astype(float), vectors.T.astype(float)
    ):
        scores += query_components[:, None] * vector_components[nodes]
    return scores


class _ShardIndex:
    """In-memory search index for one shard's graph."""

    def __init__(self, nodes: pa.Table):
        self.vectors = _to_matrix(nodes["embedding"])
        self.points = (self.vectors / np.abs(self.vectors).max()).astype(np.float32)
        targets, offsets = arrays.from_list_array(nodes["edges"])
        degrees = np.diff(offsets)
        self.edges = np.full((len(nodes), degrees.max()), NO_NODE)
        self.edges[np.arange(degrees.max()) < degrees[:, None]] = targets
        self.starts = np.flatnonzero(nodes["is_start"])
        self.ids, self.id_bounds = arrays.from_list_array(nodes["ids"])

    def nearest(self, queries: np.ndarray, count: int, beam: int | None) -> np.ndarray:
        """Return each query's top ``count`` nodes by beam search, or exactly if ``beam`` is None."""
        if beam is not None:
            candidates = beam_search(
                self.points, self.edges, self.starts, l2_normalize(queries), beam
            )
            return candidates[:, :count]
        id_order = np.argsort(self.ids[self.id_bounds[:-1]])
        vectors = self.vectors[id_order].astype(float)
        batches = np.split(
            queries, range(_EXACT_BATCH_SIZE, len(queries), _EXACT_BATCH_SIZE)
        )
        top_nodes = [
            id_order[np.argsort(-batch @ vectors.T, kind="stable")[:, :count]]
            for batch in batches
        ]
        return np.vstack(top_nodes)

    def beam_for(
        self, queries: np.ndarray, k: int, beam: int, recall: float
    ) -> int | None:
        """Double ``beam`` until sampled queries reach ``recall``; return None if no width does."""
        sample_queries = queries[:: math.ceil(len(queries) / _NUM_PROBES)]
        exact = self.nearest(sample_queries, k, None)
        while recall < 1:
            approximate = self.nearest(sample_queries, beam, beam)
            if (exact[..., None] == approximate[:, None]).any(2).mean() >= recall:
                return beam
            if (beam := 2 * beam) > len(self.vectors):
                break
        return None

    def answer(
        self, batch: pa.RecordBatch, k: int, beam: int | None, exclude_own: bool
    ) -> list:
        queries = _to_matrix(batch["embedding"])
        nodes = self.nearest(queries, beam or 2 * k, beam)
        scores = _inner_products(queries, self.vectors, nodes)
        # Smaller ids win ties, so only a node's first k + 1 ids can be in a query's top k.
        id_counts = np.append(np.minimum(np.diff(self.id_bounds), k + 1), 0)
        results = []
        for query_id, query_nodes, node_scores in zip(
            np.asarray(batch["place"]), nodes, scores
        ):
            candidate_ids = self.ids[
                arrays.concat_ranges(
                    self.id_bounds[query_nodes], id_counts[query_nodes]
                )
            ]
            candidate_scores = np.repeat(node_scores, id_counts[query_nodes])
            order = np.lexsort((candidate_ids, -candidate_scores))
            top_k = (order[candidate_ids[order] != query_id] if exclude_own else order)[
                :k
            ]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    candidate_ids[top_k],
                    candidate_scores[top_k],
                )
            )
        return list(map(np.concatenate, zip(*results)))


def _split_batches_by_key(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever ``shard``, ``dimension`` or ``is_query`` changes."""
    for batch in batches:
        keys = np.column_stack(
            [batch[name] for name in ("shard", "dimension", "is_query")]
        )
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(keys)]):
            yield tuple(keys[start]), batch[start:stop]


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = 128,
    exclude_own: bool = True,
    block_rows: int = 2048,
    recall: float = 0.95,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact inner product, and the smaller id wins ties. Each shard doubles ``beam``
    until it reaches the target ``recall``, and falls back to exact search if no beam width does or
    ``recall`` is 1. With ``exclude_own``, a query never matches the row with its own id. A query
    with fewer than ``k`` candidates returns all of them, and a query with none returns no rows.
    """

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        loaded_key = shard = None
        for (*key, is_query), group in groupby(
            _split_batches_by_key(batches), lambda item: item[0]
        ):
            group_batches = (batch for _, batch in group)
            if not is_query:
                loaded_key = key
                shard = _ShardIndex(pa.Table.from_batches(group_batches))
            elif key == loaded_key:
                for i, query_batch in enumerate(
                    coalesce_batches(group_batches, block_rows)
                ):
                    if i == 0:
                        vectors = _to_matrix(query_batch["embedding"])
                        beam_width = shard.beam_for(
                            vectors, k, max(beam, 2 * k), recall
                        )
                    results = shard.answer(query_batch, k, beam_width, exclude_own)
                    yield pa.record_batch(results, ["query_id", "vec_id", "score"])

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    # Replicate shards only to spread queries over idle cores, regardless of the query count.
    num_replicas = max(
        1, index.sparkSession.sparkContext.defaultParallelism // num_shards
    )
    nodes_df = index.withColumnRenamed("node", "place").withColumn(
        "lane", explode_range(num_replicas)
    )
    queries_by_id = _filter_valid_vectors(queries).groupBy(
        col("vec_id").alias("place"), "dimension"
    )
    shard_queries_df = queries_by_id.agg(
        F.min("embedding").alias("embedding")
    ).withColumn("shard", explode_range(num_shards))
    shard_queries_df = shard_queries_df.withColumn(
        "lane", pmod(F.hash("place"), lit(num_replicas))
    )
    combined_df = nodes_df.unionByName(shard_queries_df, allowMissingColumns=True)
    combined_df = combined_df.withColumn("is_query", isnull("ids"))
    partitioned_df = combined_df.repartitionById(
        num_shards * num_replicas, col("shard") * num_replicas + col("lane")
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "shard", "dimension", "is_query", "place"
    )
    candidates_df = sorted_df.mapInArrow(
        search_partition, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
