"""Tests for the largest differencing method on known inputs and for shard assignment invariants."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddsledger.llm import queries
from oddsledger.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_from_texts,
    collect_sorted_records,
    with_conflicting_columns,
)


def compute_shard_loads(sizes: list[int], initial_loads: list[int]) -> list[int]:
    loads = list(initial_loads)
    for size, shard in zip(
        sizes, largest_differencing(sizes, initial_loads), strict=True
    ):
        loads[shard] += size
    return loads


def validate_and_get_shard_loads(rows: list[dict]) -> list[int]:
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        assert row["size"] == len((row["text"] or "").encode()) + 1
        loads[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_text[row["text"] or ""].add(row["shard"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return sorted(loads.values())


def test_largest_differencing_on_textbook_examples():
    # Largest-first greedy gives 13 and 17 here, and the optimum is 15 each.
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0, 0])) == [8, 11, 11]
    assert compute_shard_loads([5, 4, 1], [0, 10]) == [10, 10]


@pytest.mark.parametrize("shards", [2, 3, 8])
def test_loads_match_reference_implementation(shards):
    sizes = random.Random(shards).sample(range(1, 10**15), 60)
    partial_loads = [[size] + [0] * (shards - 1) for size in sizes]
    while len(partial_loads) > 1:
        *partial_loads, second, first = sorted(
            partial_loads, key=lambda loads: max(loads) - min(loads)
        )
        partial_loads.append(
            list(map(sum, zip(sorted(first), sorted(second, reverse=True))))
        )
    assert sorted(compute_shard_loads(sizes, [0] * shards)) == sorted(partial_loads[0])


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1), st.integers(1, 9))
def test_load_imbalance_never_exceeds_largest_size(sizes, num_shards):
    loads = compute_shard_loads(sizes, [0] * num_shards)
    assert max(loads) - min(loads) <= max(sizes)


def test_shards_stay_balanced_when_hot_key_skews_one_bucket(spark):
    rng = random.Random(1)
    texts = [f"{i} " + "x" * rng.randint(0, 300) for i in range(2000)]
    texts += ["hot" * 25] * 1000
    loads = validate_and_get_shard_loads(
        collect_sorted_records(
            assign_shards(make_documents_from_texts(spark, texts), 4, bucket_size=200)
        )
    )
    assert len(loads) == 4 and loads[-1] - loads[0] <= 10


def test_edge_case_rows_keep_columns_and_get_unique_slots(spark, tmp_path):
    rows = [
        (doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, "a", None, None)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows * 2), "shard", "slot", "size", "_digest", "digest"
    )
    assigned_df = assign_shards(docs_df, 3)
    assigned_rows = collect_sorted_records(assigned_df)
    assert len(assigned_rows) == 2 * len(rows) and {
        row["_digest"] for row in assigned_rows
    } == {"mine"}
    assert validate_and_get_shard_loads(assigned_rows)[-1] == 2 * 30_001
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_rows = collect_sorted_records(spark.read.parquet(str(tmp_path / "shards")))
    assert validate_and_get_shard_loads(written_rows) == validate_and_get_shard_loads(
        assigned_rows
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_from_texts(spark, []), 8).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(make_documents_from_texts(spark, []), 0)


def test_balanced_shards_query_checksums_every_document(spark, typical_folder):
    texts = [
        row["text"]
        for row in collect_sorted_records(
            pq.read_table(f"{typical_folder}/documents.parquet")
        )
    ]
    rows = collect_sorted_records(queries.balanced_shards(spark, typical_folder))
    assert [row["text_crc32"] for row in rows] == [
        zlib.crc32(text.encode()) for text in texts
    ]
    loads = validate_and_get_shard_loads(
        [row | {"text": text} for row, text in zip(rows, texts)]
    )
    assert len(loads) == 8 and loads[-1] < 1.002 * loads[0]
