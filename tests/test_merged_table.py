"""Tests for upserting batches of trades into a stored table."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from oddsledger.operators.trades import arrival_rank, event_key, with_period
from oddsledger.plans.publish import (
    merge_trades,
    release_stored_trades,
    open_trade_store,
)
from oddsledger.sources import storage
from oddsledger.sources.key_filter import KeyFilter, find_candidate_files
from oddsledger.sources.merged_table import MergedTable
from oddsledger.sources.monthly import MonthlyTable
from tests.support import (
    DAY,
    FEBRUARY,
    JANUARY,
    read_folder_contents,
    make_sources,
    collect_sorted_rows,
)

MARCH = FEBRUARY + 29 * DAY


@pytest.fixture
def store(spark, tmp_path):
    table = open_trade_store(spark, str(tmp_path / "trade store"))
    merge(
        table,
        ("t1", "x", JANUARY, None),
        ("t2", "y", JANUARY, 5),
        ("t3", None, MARCH, 5),
    )
    return table


def make_trade_batch(spark, *trades: tuple):
    columns = ["trade_id", "external_trade_id", "observed_at", "received_at"]
    return make_sources(spark, trades=[dict(zip(columns, trade)) for trade in trades])[
        "trades"
    ]


def make_keyed_batch(spark, *trades: tuple):
    return with_period(make_trade_batch(spark, *trades)).withColumn(
        "event_key", event_key()
    )


def merge(store, *trades: tuple) -> None:
    merge_trades(store, make_trade_batch(store.spark, *trades))


def read_store_contents(store) -> dict[str, str]:
    rows = collect_sorted_rows(store.read(), "trade_id", "period")
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_upsert_replaces_row_across_months_without_rewriting_other_files(store):
    march_files = [file for file in store.files() if "2024-03" in file]
    merge(
        store,
        ("t4", "x", FEBRUARY, 9),
        ("t5", "x", MARCH, 10),
        ("t6", "y", FEBRUARY, 5),
    )
    assert read_store_contents(store) == {
        "t2": "2024-01",
        "t3": "2024-03",
        "t4": "2024-02",
    }
    assert [file for file in store.files() if "2024-03" in file] == march_files


def test_month_is_dropped_when_its_only_row_is_replaced(store):
    merge(store, ("t0", "t3", JANUARY, 5))
    assert set(read_store_contents(store).values()) == {"2024-01"}


def test_replayed_or_empty_batch_writes_nothing(store, tmp_path):
    before = read_folder_contents(tmp_path)
    merge(store, ("t1", "x", JANUARY, None), ("t3", None, MARCH, 5))
    merge(store)
    assert read_folder_contents(tmp_path) == before


def test_merge_failure_before_commit_preserves_previous_state(store, monkeypatch):
    def simulate_failure(*_) -> None:
        raise OSError("stopped")

    before = read_store_contents(store)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "write_bytes", simulate_failure)
        merge(store, ("t4", "x", JANUARY, 1))
    assert read_store_contents(store) == before
    merge(store, ("t4", "x", JANUARY, 1))
    assert sorted(read_store_contents(store)) == ["t2", "t3", "t4"]


def test_overwriting_table_with_itself_compacts_small_files(store):
    merge(store, ("t4", "z", JANUARY, 1))
    before = read_store_contents(store)
    assert len(store.files()) == 3
    store.overwrite(store.read())
    assert len(store.files()) == 2 and read_store_contents(store) == before


def test_separate_reader_sees_latest_commit(spark, store):
    reader = open_trade_store(spark, store.folder)
    assert read_store_contents(reader) == read_store_contents(store)
    merge(store, ("t4", "z", JANUARY, 1))
    assert "t4" in read_store_contents(reader)


def test_small_batch_reads_few_files_and_rewrites_none(spark, tmp_path, tiny_tasks):
    table = open_trade_store(spark, str(tmp_path))
    merge(table, *[(f"t{n}", f"event {n}", JANUARY, 5) for n in range(2000)])
    files_before = set(table.files())
    keys_df = spark.createDataFrame([("event 7",), ("event 1234",)], "event_key string")
    assert len(files_before) >= 50 and len(table.lookup(keys_df).inputFiles()) <= 2

    merge(
        table, *[(f"better {n}", f"event {n}", JANUARY, 1) for n in range(7, 2000, 100)]
    )
    assert (
        files_before < set(table.files())
        and len(table.files()) == len(files_before) + 1
    )
    assert collect_sorted_rows(table.lookup(keys_df), "trade_id") == [
        ("better 7",),
        ("t1234",),
    ]
    assert len(read_store_contents(table)) == 2000 and not table.superseded()


def test_accumulated_runs_are_compacted_and_listed_as_superseded(store):
    for index in range(4):
        merge(store, (f"new {index}", "z", JANUARY, 9 - index))
    assert sorted(read_store_contents(store)) == ["new 3", "t1", "t2", "t3"]
    assert len(store.files()) == 3 and len(store.superseded()) == 4
    assert not any(
        file.split("/")[0] in "".join(store.superseded()) for file in store.files()
    )


def test_replaced_row_stays_hidden_after_newer_runs_are_compacted(spark, tmp_path):
    table = open_trade_store(spark, str(tmp_path))
    merge(table, *[(f"t{n}", f"event {n}", JANUARY, 5) for n in range(20)])
    merge(table, ("better", "event 7", FEBRUARY, 1))
    merge(table, *[(f"t{n}", f"event {n}", MARCH, 5) for n in range(20, 23)])
    assert len(table.superseded()) == 2
    assert read_store_contents(table).keys() == {
        f"t{n}" for n in range(23) if n != 7
    } | {"better"}


def test_merge_deduplicates_above_broadcast_threshold(store, monkeypatch):
    monkeypatch.setattr("oddsledger.sources.merged_table._FEW_HASHES", 0)
    merge(store, ("t4", "x", FEBRUARY, 9), ("t2", "y", JANUARY, 5))
    assert collect_sorted_rows(store.read_by_month(), "trade_id") == [
        ("t2",),
        ("t3",),
        ("t4",),
    ]


def test_read_scans_each_run_once_without_shuffle(store):
    merge(store, ("t4", "x", FEBRUARY, 9), ("t5", "z", MARCH, 9))
    merge(store, ("t6", "x", MARCH, 8), ("t7", "y", MARCH, 1))
    assert sorted(read_store_contents(store)) == ["t3", "t5", "t6", "t7"]
    for df in (store.read(), store.read_by_month()):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert (
            sum(
                "FileScan" in line and "received_at#" in line
                for line in plan.split("\n")
            )
            == 3
        )
        assert "Exchange hashpartitioning" not in plan


def test_batch_is_scanned_once_for_keys_and_once_for_rows(spark, store):
    batch_df = make_trade_batch(
        spark, ("t4", "x", JANUARY, 1), ("t5", "z", MARCH, 1), (None, None, MARCH, 1)
    )
    rows_read = spark.sparkContext.accumulator(0)
    merge_trades(
        store,
        batch_df.rdd.map(lambda row: rows_read.add(1) or row).toDF(batch_df.schema),
    )
    assert rows_read.value == 2 * 3
    assert read_store_contents(store).keys() == {"t2", "t3", "t4", "t5", None}


@pytest.mark.parametrize("size", [0, 5])
def test_run_row_count_is_collected_during_write(spark, tmp_path, size):
    table = MergedTable(
        spark, str(tmp_path), {"id": "bigint"}, ["id"], lambda df: df.distinct()
    )
    spark.sparkContext.setJobGroup(job_group := str(tmp_path), "one write")
    try:
        table.overwrite(spark.range(size))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # One job for the shuffle map stage and one for the write.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)) <= 2
    assert sum(table._runs().values()) == table.read().count() == size


def test_upsert_matches_null_keys(store):
    for received_at in (9, 7, 8):
        merge(store, (None, None, JANUARY, received_at), ("t2", "y", JANUARY, 5))
    actual = collect_sorted_rows(store.read(), "trade_id", "received_at")
    assert actual == [("t1", None), ("t2", 5), ("t3", 5), (None, 7)]


def test_hash_collision_does_not_replace_different_key(spark, tmp_path):
    table = open_trade_store(spark, str(tmp_path))
    table._hash = xxhash64(length("event_key"))
    merge(table, ("t1", "x", JANUARY, 5), ("t2", "y", JANUARY, 5))
    merge(table, ("t3", "x", JANUARY, 1))
    assert sorted(read_store_contents(table)) == ["t2", "t3"]


def test_replacement_duplicated_by_enrichment_is_returned_once(spark, store):
    replacement_df = make_keyed_batch(spark, ("t4", "x", JANUARY, 1))
    store.keep_best(replacement_df, arrival_rank(), complete=lambda df: df.union(df))
    assert sorted(read_store_contents(store)) == ["t2", "t3", "t4"]


def test_compaction_drops_lower_priority_duplicate_from_unchecked_append(spark, store):
    store.add(make_keyed_batch(spark, ("worse", "y", JANUARY, 9)))
    merge(store, *[(f"t{n}", f"event {n}", MARCH, 5) for n in range(4, 7)])
    assert len(store.superseded()) == 2
    assert sorted(read_store_contents(store)) == [f"t{n}" for n in range(1, 7)]


@pytest.mark.parametrize(("repeated", "broadcasts"), [(45, 1), (150, 0)])
def test_replay_of_most_rows_is_not_broadcast(
    spark, tmp_path, tiny_tasks, monkeypatch, repeated, broadcasts
):
    table = open_trade_store(spark, str(tmp_path))
    trade_ids = [f"t{n}" for n in range(200)]
    merge(table, *[(trade_id, None, JANUARY, 5) for trade_id in trade_ids])
    broadcast_dfs = []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or df.hint("broadcast")
    )
    merge(
        table,
        ("better", "t0", JANUARY, 1),
        *[(trade_id, None, JANUARY, 5) for trade_id in trade_ids[:repeated]],
    )
    assert len(broadcast_dfs) == broadcasts
    assert read_store_contents(table).keys() == {"better", *trade_ids[1:]}


def test_lookup_reads_no_data_files_for_new_keys(spark, tmp_path, tiny_tasks):
    def make_event_keys(start: int, stop: int):
        return spark.range(start, stop).selectExpr("concat('event ', id) AS event_key")

    table = open_trade_store(spark, str(tmp_path))
    merge(table, *[(f"t{n}", f"event {n}", JANUARY + n * 3600, 5) for n in range(2000)])
    merge(table, *[(f"t{n}", f"event {n}", MARCH, 5) for n in range(2000, 2100)])
    assert len(table.files()) >= 50
    assert table.lookup(make_event_keys(5000, 5200)).inputFiles() == []
    matched_df = table.lookup(make_event_keys(2097, 20_000))
    assert len(matched_df.inputFiles()) <= 3
    assert collect_sorted_rows(matched_df, "trade_id") == [
        ("t2097",),
        ("t2098",),
        ("t2099",),
    ]
    assert table.lookup(make_event_keys(0, 20_000)).count() == 2100


@pytest.mark.parametrize("stride", [10_007, 3])
def test_key_filter_returns_exactly_the_files_containing_keys(
    spark, tmp_path, tiny_tasks, stride
):
    def hash_ids(ids_df):
        return ids_df.selectExpr("xxhash64(id) AS hash", "string(id) AS file")

    key_filter = KeyFilter(storage.qualify_path(spark, tmp_path / "keys"), 60_000)
    key_filter.write(hash_ids(spark.range(60_000)))
    candidate_files = find_candidate_files(
        hash_ids(spark.range(0, 120_000, stride)).drop("file"), [key_filter]
    )
    assert sorted(map(int, candidate_files)) == list(range(0, 60_000, stride))


def test_lookup_works_without_key_filters(spark, tmp_path):
    table = MergedTable(
        spark, str(tmp_path), {"id": "bigint"}, ["id"], lambda df: df.distinct()
    )
    table.add(spark.range(5))
    assert collect_sorted_rows(table.lookup(spark.range(3, 9))) == [(3,), (4,)]


def read_with_duckdb(release) -> list[tuple]:
    query = f"SELECT trade_id, market_id FROM read_parquet('{release}/**/*.parquet') ORDER BY 1"
    return duckdb.sql(query).fetchall()


def test_store_release_is_deduplicated_and_immutable(spark, store, tmp_path):
    catalog = make_sources(spark)
    first_release = tmp_path / "first"
    second_release = tmp_path / "second"
    merge(store, ("t4", "x", FEBRUARY, 9))
    release_stored_trades(store, str(first_release), catalog)
    assert read_with_duckdb(first_release) == [("t2", None), ("t3", None), ("t4", None)]
    before = read_folder_contents(first_release)

    merge(store, ("t5", "y", JANUARY, 1))
    for release in (first_release, second_release):
        release_stored_trades(store, str(release), catalog)
    assert read_with_duckdb(second_release) == [
        ("t3", None),
        ("t4", None),
        ("t5", None),
    ]
    assert read_folder_contents(first_release) == before


def test_interrupted_release_resumes_from_original_snapshot(
    spark, store, tmp_path, monkeypatch
):
    def simulate_failure(*_) -> None:
        raise RuntimeError("stopped")

    release_args = store, str(tmp_path / "release"), make_sources(spark)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(MonthlyTable, "write", simulate_failure)
        release_stored_trades(*release_args)
    merge(store, ("t4", "z", JANUARY, 1))
    release_stored_trades(*release_args)
    assert [trade_id for trade_id, _ in read_with_duckdb(tmp_path / "release")] == [
        "t1",
        "t2",
        "t3",
    ]
