"""Test nearest-neighbour recall against brute force, and exact results on small or edge-case tables."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oddsledger.llm import pruned_graph, queries
from oddsledger.llm.neighbours import build_index, search_index
from tests.llm.corpus import collect_sorted_records, with_conflicting_columns
from tests.support import data_folder, collect_sorted_rows


def make_vectors_df(spark, rows: list[tuple]):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.table(list(zip(*rows)) or [[], []], schema)
    ).coalesce(2)


def brute_force_knn(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        ids = [
            id_
            for id_ in vectors
            if id_ != query_id and len(vectors[id_]) == len(query)
        ]
        scores = np.cumsum(np.array([vectors[id_] for id_ in ids]) * query, axis=1)[
            :, -1
        ]
        top_k = np.lexsort((ids, -scores))[:k]
        rows += [
            (query_id, rank, ids[idx], float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return sorted(rows, key=repr)


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    assert len(actual) == len(expected)
    pairs = [
        {(query, id_, score) for query, _, id_, score in rows}
        for rows in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(expected)


def test_robust_prune_drops_occluded_candidates_unless_relaxed():
    angles = np.array([0, 0.1, 0.2, -0.15, 1.5])
    points = pruned_graph.augment_vectors(
        np.column_stack([np.cos(angles), np.sin(angles)])
    )
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, pruned_graph.NO_NODE]])
    assert pruned_graph.robust_prune(points, node, candidates, 4, 1.0).tolist() == [
        [1, 3, -1, -1]
    ]
    assert pruned_graph.robust_prune(points, node, candidates, 4, 1.2).tolist() == [
        [1, 3, 4, -1]
    ]


@pytest.mark.parametrize("clusters", [0, 10])
def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark, clusters):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4500, 24))
    if clusters:
        matrix += (
            4 * rng.normal(size=(clusters, 24))[rng.integers(0, clusters, len(matrix))]
        )
    matrix *= rng.lognormal(0, 0.5, (len(matrix), 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_vectors_df(spark, list(vectors.items()))
    index = build_index(vectors_df, shard_rows=1500)
    assert sorted(
        id_ for (ids,) in collect_sorted_rows(index, "ids") for id_ in ids
    ) == list(vectors)
    result_df = search_index(
        index, vectors_df.filter("vec_id % 100 = 0"), 10, block_rows=20
    )
    assert (
        recall(
            collect_sorted_rows(result_df),
            brute_force_knn(vectors, range(0, 4500, 100), 10),
        )
        >= 0.95
    )


@pytest.mark.parametrize("dimension", [64, 768])
def test_narrow_beam_is_widened_and_exact_search_matches_brute_force(spark, dimension):
    vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(1500, dimension)).tolist())
    )
    vectors_df = make_vectors_df(spark, list(vectors.items()))
    index = build_index(
        vectors_df, settings=pruned_graph.GraphSettings(degree=16, beam=24)
    )
    query_df = vectors_df.filter("vec_id % 25 = 0")
    expected = brute_force_knn(vectors, range(0, 1500, 25), 10)
    assert (
        recall(
            collect_sorted_rows(search_index(index, query_df, 10, beam=20, recall=0)),
            expected,
        )
        < 0.8
    )
    assert (
        recall(
            collect_sorted_rows(search_index(index, query_df, 10, beam=20)), expected
        )
        >= 0.9
    )
    assert collect_sorted_rows(search_index(index, query_df, 10, recall=1)) == expected


def test_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_vectors = {n: [1.0, 0.0] for n in range(8)} | {
        8: [-2.0, 1.0],
        9: [1e-60, 0.0],
        10: [0.0, 1e60],
    }
    valid_vectors |= {11: [1.0, 2.0, 3.0], 12: [3.0, 2.0, 1.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 20),
        (None, [5.0, 5.0]),
        (0, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, [*rows, (8, [7.0, 7.0])]), "shard", "score", "rank"
    )
    for shard_rows in (2, 100):
        result_df = search_index(build_index(vectors_df, shard_rows), vectors_df, 4)
        assert collect_sorted_rows(result_df) == brute_force_knn(
            valid_vectors, valid_vectors, 4
        )


def test_empty_index_and_empty_queries(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    index = build_index(single_row_df)
    assert search_index(build_index(empty_df), single_row_df, 3).collect() == []
    assert (
        search_index(index, empty_df, 3).collect()
        == search_index(index, single_row_df, 3).collect()
        == []
    )
    assert collect_sorted_rows(
        search_index(index, single_row_df, 3, exclude_own=False)
    ) == [(1, 1, 1, 1.0)]


def test_nearest_neighbours_query_recall(spark):
    folder = data_folder("sf0.1")
    rows = collect_sorted_records(
        pq.read_table(f"{folder}/embeddings.parquet"), "vec_id"
    )
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    expected = brute_force_knn(vectors, [id_ for id_ in vectors if id_ % 20 == 0], 20)
    assert (
        recall(collect_sorted_rows(queries.nearest_neighbours(spark, folder)), expected)
        >= 0.98
    )
