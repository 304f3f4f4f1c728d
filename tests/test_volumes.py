"""Tests for the shuffle write volume of jobs. All rows and identifiers are synthetic."""

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, expr, length

from oddsledger.plans import export, publish, reconcile, reproduce
from oddsledger.schemas import SOURCE_TABLES
from oddsledger.sources.monthly import MonthlyTable, read_table
from oddsledger.sources.tables import Sources, read_source_stream
from oddsledger.streaming.publishing import TradePublisher
from tests.support import JANUARY, collect_sorted_rows, write_sources

INSTRUMENTS, FACTS, ID_BYTES = 100, 10_000, 2048
# A quarter of a fact table's size if every row carries its own copy of the identifier.
SHARED_ID_BYTES = FACTS * ID_BYTES // 4
# An identifier size large enough to dominate the size of the row it belongs to.
TOKEN_BYTES = 16 * ID_BYTES


@pytest.fixture(scope="module")
def sources(spark):
    """Build fact rows assigned round-robin to instruments with long, incompressible identifiers."""

    def make_table(name: str, num_rows: int, **column_exprs: str):
        column_types = SOURCE_TABLES[name].items()
        columns = [
            expr(column_exprs.get(column, "NULL")).cast(dtype).alias(column)
            for column, dtype in column_types
        ]
        df = spark.range(num_rows, numPartitions=1).select(*columns)
        # Drop size statistics via an RDD, or Spark would broadcast such small fact tables.
        return name, df.rdd.toDF(df.schema) if num_rows == FACTS else df

    instrument_key = {"instrument_id": f"id % {INSTRUMENTS}"}
    fact_exprs = instrument_key | dict.fromkeys(
        ["observed_at", "received_at"], f"{JANUARY} + id"
    )
    hashes_expr = (
        f"transform(sequence(1, {ID_BYTES // 32}), n -> md5(concat(id, ':', n)))"
    )
    external_id_exprs = {
        "external_id_kind": "'token'",
        "external_id_value": f"array_join({hashes_expr}, '')",
    }
    tables = [
        make_table(
            "prediction_outcomes", INSTRUMENTS, market_id="id", **instrument_key
        ),
        make_table(
            "provider_instrument_ids",
            INSTRUMENTS,
            **external_id_exprs,
            **instrument_key,
        ),
        make_table(
            "price_bars", FACTS, price_bar_id="id", bar_period="'1 day'", **fact_exprs
        ),
        make_table("trades", FACTS, trade_id="id", **fact_exprs),
    ]
    return Sources.from_frames(spark, dict(tables))


@contextmanager
def shuffling_under(spark, limit: int) -> Iterator[None]:
    """Assert that shuffle files written inside the ``with`` block total under ``limit`` bytes."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(disk_manager.localDirsString())

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    stop_event = threading.Event()

    # Spark may clean up shuffle files at any time after use, so poll while the block runs.
    def poll_file_sizes() -> None:
        while not stop_event.wait(0.02):
            with suppress(FileNotFoundError):
                file_sizes.update(
                    (path, path.stat().st_size)
                    for path in list_shuffle_files() - existing_files
                )

    (poller := threading.Thread(target=poll_file_sizes)).start()
    try:
        yield
    finally:
        stop_event.set()
        poller.join()
    assert sum(file_sizes.values()) < limit


def run_trade_stream(job: TradePublisher, trades, sources: Sources) -> None:
    trades.write.parquet(input_path := f"{job.folder}/inbox", "append")
    job.start(
        read_source_stream(job.spark, input_path, "trades"), sources
    ).awaitTermination()


def test_releasing_stored_trades_shuffles_only_replaced_rows(spark, sources, tmp_path):
    job = TradePublisher(spark, str(tmp_path / "stream"))
    trades = sources["trades"]
    earlier_duplicate = trades.filter("trade_id = 0").withColumn(
        "received_at", col("received_at") - 1
    )
    run_trade_stream(job, trades.filter("trade_id % 2 = 0"), sources)
    run_trade_stream(
        job, trades.filter("trade_id % 2 = 1").union(earlier_duplicate), sources
    )
    with shuffling_under(spark, 5 * FACTS):
        publish.release_stored_trades(job.trades, str(tmp_path / "cut"))
    released_df = read_table(spark, str(tmp_path / "cut/example"), "trades")
    assert released_df.count() == FACTS
    assert collect_sorted_rows(released_df.filter("trade_id = 0"), "received_at") == [
        (JANUARY - 1,)
    ]


def test_stream_does_not_shuffle_identifiers_per_trade(spark, sources, tmp_path):
    job = TradePublisher(spark, str(tmp_path))
    with shuffling_under(spark, SHARED_ID_BYTES):
        run_trade_stream(job, sources["trades"], sources)
    assert job.read().count() == FACTS


def test_batches_with_disjoint_keys_are_read_without_shuffle(spark, sources, tmp_path):
    store = publish.open_trade_store(spark, str(tmp_path))
    for parity in (0, 1):
        publish.merge_trades(
            store, sources["trades"].filter(f"trade_id % 2 = {parity}")
        )
    with shuffling_under(spark, FACTS):
        assert store.read().toArrow().num_rows == FACTS


@pytest.mark.parametrize(
    "job",
    [
        export.export_trades,
        export.export_candles,
        publish.publish_trades,
    ],
)
def test_table_write_does_not_shuffle_identifiers_per_fact_row(spark, sources, job):
    with shuffling_under(spark, SHARED_ID_BYTES):
        written_df = job(spark, sources)
    assert written_df.filter(length("external_ids") > ID_BYTES).count() == FACTS


def test_shuffle_partition_count_scales_with_table_size(
    spark, sources, tmp_path, monkeypatch
):
    monkeypatch.setattr("oddsledger.session._STORED_BYTES_PER_PARTITION", 10_000)
    session, partition_counts = spark.newSession(), []
    for _ in range(2):
        sources["trades"].write.parquet(str(tmp_path / "trades.parquet"), "append")
        trades = Sources.from_folder(session, str(tmp_path))["trades"]
        plan = trades.distinct()._jdf.queryExecution().executedPlan().toString()
        partition_counts.append(
            int(re.search(r"(\d+)\), ENSURE_REQUIREMENTS", plan)[1])
        )
    assert partition_counts[1] >= 2 * partition_counts[0]
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


@pytest.mark.parametrize(
    "job",
    [
        publish.publish_release,
        reproduce.reproduce_dataset,
        reconcile.audit_row_counts,
    ],
)
def test_release_build_does_not_shuffle_identifiers_per_fact_row(spark, sources, job):
    with shuffling_under(spark, 2 * SHARED_ID_BYTES):
        job(spark, sources)


def test_resumed_release_does_not_shuffle_identifiers_per_fact_row(
    spark, sources, tmp_path
):
    class FailingCommitTable(MonthlyTable):
        def commit_month(self, staged, period):
            raise RuntimeError("stopped")

    unreadable_sources = Sources(
        spark, lambda table: pytest.fail(f"{table} was asked for")
    )
    with shuffling_under(spark, 2 * SHARED_ID_BYTES):
        with pytest.raises(RuntimeError, match="stopped"):
            publish.publish_release(
                spark, sources, str(tmp_path), table_type=FailingCommitTable
            )
        report = publish.publish_release(spark, unreadable_sources, str(tmp_path))
    assert collect_sorted_rows(report.filter("table_name = 'all'"), "row_count") == [
        (2 * FACTS + INSTRUMENTS,)
    ]


@pytest.fixture(scope="module")
def heavy_folder(sources, tmp_path_factory):
    """Write the sources as Parquet, padding each fact row with a unique, incompressible string."""
    folder = tmp_path_factory.mktemp("heavy")
    hashes_expr = f"transform(sequence(1, {ID_BYTES // 32}), n -> md5(concat(observed_at, ':', n)))"
    for name in SOURCE_TABLES:
        df = sources[name]
        if "observed_at" in df.columns:
            df = df.withColumn("manifest_id", expr(f"array_join({hashes_expr}, '')"))
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture
def shuffling_once(spark, settings):
    """Disable auto-broadcast joins and return a check allowing one shuffle per padded fact table."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    return lambda tables: shuffling_under(spark, tables * FACTS * ID_BYTES * 5 // 4)


def test_reproduce_dataset_shuffles_facts_once(spark, heavy_folder, shuffling_once):
    with shuffling_once(tables=2):
        summary = reproduce.reproduce_dataset(spark, heavy_folder).summary().collect()
    assert (
        sum(row.n for row in summary if row.section == "folders")
        == 2 * FACTS + INSTRUMENTS
    )


def test_row_count_audit_shuffles_facts_once(spark, heavy_folder, shuffling_once):
    with shuffling_once(tables=2):
        report = reconcile.audit_row_counts(spark, heavy_folder).collect()
    assert [row.status for row in report] == ["PASS"] * 5
    assert sum(row.published_rows for row in report) == 2 * FACTS + INSTRUMENTS


@pytest.mark.parametrize("job", [export.export_candles, export.export_trades])
def test_export_shuffles_facts_once(spark, heavy_folder, shuffling_once, job):
    with shuffling_once(tables=1):
        written_df = job(spark, heavy_folder)
    assert written_df.filter(length("external_ids") > ID_BYTES).count() == FACTS


@pytest.mark.parametrize(
    "job, tables", [(publish.publish_release, 2), (publish.publish_trades, 1)]
)
def test_publish_shuffles_facts_once(spark, heavy_folder, shuffling_once, job, tables):
    with shuffling_once(tables):
        job(spark, heavy_folder)


def test_resumed_release_shuffles_facts_once(
    spark, heavy_folder, shuffling_once, tmp_path
):
    class FailingCommitTable(MonthlyTable):
        def commit_month(self, staged, period):
            raise RuntimeError("stopped")

    unreadable_sources = Sources(
        spark, lambda table: pytest.fail(f"{table} was asked for")
    )
    with shuffling_once(tables=2):
        with pytest.raises(RuntimeError, match="stopped"):
            publish.publish_release(
                spark, heavy_folder, str(tmp_path), table_type=FailingCommitTable
            )
        report = publish.publish_release(spark, unreadable_sources, str(tmp_path))
    assert collect_sorted_rows(report.filter("table_name = 'all'"), "row_count") == [
        (2 * FACTS + INSTRUMENTS,)
    ]


@pytest.fixture(scope="module")
def catalog_folder(tmp_path_factory):
    """Write markets that each have one instrument, one row per fact table and a very long identifier."""
    entity_keys = [
        {"market_id": f"m{n}", "instrument_id": f"i{n}"} for n in range(INSTRUMENTS)
    ]
    time_columns = dict.fromkeys(["observed_at", "resolved_at"], JANUARY) | {
        "bar_period": "1 day"
    }
    rows = [
        dict.fromkeys(["price_bar_id", "trade_id", "resolution_id"], str(n))
        | {
            "external_id_kind": "token",
            "external_id_value": Random(n).randbytes(TOKEN_BYTES // 2).hex(),
        }
        | keys
        | time_columns
        for n, keys in enumerate(entity_keys)
    ]
    return write_sources(
        tmp_path_factory.mktemp("catalog"), **dict.fromkeys(SOURCE_TABLES, rows)
    )


def test_resumed_release_shuffles_identifiers_once_by_join_key_and_once_by_month(
    spark, catalog_folder, settings, tmp_path
):
    class FailingCommitTable(MonthlyTable):
        def commit_month(self, staged, period):
            raise RuntimeError("stopped")

    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    unreadable_sources = Sources(
        spark, lambda table: pytest.fail(f"{table} was asked for")
    )
    tables_with_ids = ["markets", "resolutions", "candles_1d", "trades"]
    id_bytes_per_table = INSTRUMENTS * TOKEN_BYTES
    with shuffling_under(
        spark, 2 * len(tables_with_ids) * id_bytes_per_table + id_bytes_per_table // 2
    ):
        with pytest.raises(RuntimeError, match="stopped"):
            publish.publish_release(
                spark, catalog_folder, str(tmp_path), table_type=FailingCommitTable
            )
        publish.publish_release(spark, unreadable_sources, str(tmp_path))
    for table in tables_with_ids:
        written_df = read_table(spark, str(tmp_path / "example"), table)
        assert (
            written_df.filter(length("external_ids") > TOKEN_BYTES).count()
            == INSTRUMENTS
        )
