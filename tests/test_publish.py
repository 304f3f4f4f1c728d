"""End-to-end release tests: checksums, reruns and using a release as an analysis source."""

import hashlib
import json
import shutil

import pyarrow.parquet as pq
import pytest

from oddsledger.operators import normalize
from oddsledger.plans import overview, publish, reconcile, tape
from oddsledger.plans.equivalents import load_shared_sql
from oddsledger.plans.examples import EXAMPLE_CUTOFF
from oddsledger.sources.tables import Sources
from tests.support import (
    DAY,
    FEBRUARY,
    JANUARY,
    assert_same_rows,
    make_binary_market,
    read_folder_contents,
    make_sources,
    make_parquet_bytes,
    collect_sorted_rows,
    run_sql,
    make_market_sources,
)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("releases")


@pytest.fixture(scope="module")
def report(spark, odd_folder, root):
    return publish.publish_release(spark, odd_folder, str(root), EXAMPLE_CUTOFF)


@pytest.fixture
def copied_root(root, report, tmp_path):
    return shutil.copytree(root, tmp_path / "copy")


def test_monthly_row_counts_match_reference_sql(report, odd_folder):
    monthly_counts_df = report.filter("period <> 'all'").select(
        "table_name", "period", "row_count"
    )
    assert_same_rows(
        monthly_counts_df,
        run_sql(load_shared_sql("published_month_counts"), odd_folder),
    )


def test_reported_counts_and_hashes_match_files(report, root):
    for row in report.collect():
        table_glob = row.table_name.replace("all", "*")
        month_glob = (
            "*/*"
            if row.period == "all"
            else "year={}/month={}".format(*row.period.split("-"))
        )
        files = sorted(root.glob(f"example/{table_glob}/{month_glob}/*.parquet"))
        hashes = [sha256(path.read_bytes()) for path in files]
        joined_hashes = "".join(sorted(hashes) if row.period == "all" else hashes)
        assert row.snapshot_id == sha256(joined_hashes.encode())
        assert row.row_count == sum(pq.read_metadata(path).num_rows for path in files)
        assert row.partition_count == len({path.parent for path in files})
    summary = json.loads((root / "example" / publish.RELEASE_FILE).read_text())
    assert (
        summary["snapshot_id"]
        == report.filter("table_name = 'all'").first().snapshot_id
    )


def test_trade_files_are_sorted_by_timestamp_and_id(report, root):
    for path in root.glob("example/trades/*/*/*.parquet"):
        table = pq.ParquetFile(path).read(["observed_at", "trade_id"])
        assert table == table.sort_by(
            [("observed_at", "ascending"), ("trade_id", "ascending")]
        )


def test_rerun_leaves_finalized_release_unchanged(
    spark, typical_folder, report, copied_root, caplog
):
    before = read_folder_contents(copied_root)
    rerun_report = publish.publish_release(
        spark, typical_folder, str(copied_root), EXAMPLE_CUTOFF
    )
    assert_same_rows(rerun_report, report)
    assert "is final" in caplog.text
    with pytest.raises(ValueError, match="begun with the limits"):
        publish.publish_release(spark, typical_folder, str(copied_root))
    assert read_folder_contents(copied_root) == before


def test_interrupted_release_is_resumed(spark, odd_folder, report, root, tmp_path):
    ignore_unwritten = shutil.ignore_patterns(
        publish.RELEASE_FILE, "_manifest.json", "year=2026"
    )
    interrupted_root = shutil.copytree(
        root, tmp_path / "stopped", ignore=ignore_unwritten
    )
    before = read_folder_contents(interrupted_root)
    resumed_report = publish.publish_release(
        spark, odd_folder, str(interrupted_root), EXAMPLE_CUTOFF
    )
    assert_same_rows(resumed_report.drop("snapshot_id"), report.drop("snapshot_id"))
    assert before.items() < read_folder_contents(interrupted_root).items()


def test_detects_missing_partitions_in_finalized_release(
    spark, odd_folder, report, root, tmp_path
):
    partial_root = shutil.copytree(
        root, tmp_path / "partial", ignore=shutil.ignore_patterns("*=2026")
    )
    with pytest.raises(OSError, match="no longer give this release id"):
        publish.publish_release(spark, odd_folder, str(partial_root), EXAMPLE_CUTOFF)


def test_detects_extra_file_in_completed_partition(spark, odd_folder, copied_root):
    partition_dir = next(copied_root.glob("example/trades/year=*/month=*"))
    (partition_dir / "extra.parquet").write_bytes(
        make_parquet_bytes("trades", [{"trade_id": "extra"}])
    )
    audit_df = reconcile.audit_row_counts(
        spark, odd_folder, str(copied_root / "example")
    )
    assert collect_sorted_rows(audit_df.filter("status = 'FAIL'"), "table_name") == [
        ("trades",)
    ]
    manifest = (partition_dir / "_manifest.json").read_text()
    with pytest.raises(OSError, match="differ from what was written"):
        publish.publish_release(spark, odd_folder, str(copied_root), EXAMPLE_CUTOFF)
    assert (partition_dir / "_manifest.json").read_text() == manifest


def test_analysis_results_match_between_release_and_sources(
    spark, odd_folder, tmp_path
):
    publish.publish_release(spark, odd_folder, str(tmp_path), cutoff=None)
    release = Sources.from_release(spark, str(tmp_path / "example"))
    for job in (
        overview.top_markets,
        overview.outcomes_by_category,
        overview.resolution_timing,
        overview.monthly_coverage,
        tape.genuine_trades,
        publish.publish_trades,
    ):
        assert_same_rows(job(spark, release), job(spark, odd_folder))


def test_release_of_empty_tables_reports_no_files(spark, empty_folder):
    report = publish.publish_release(spark, empty_folder)
    assert collect_sorted_rows(report) == [("all", "all", 0, 0, "(no files)")]


def trades(*rows: tuple) -> list[dict]:
    columns = ["trade_id", "external_trade_id", "observed_at", "received_at"]
    return [dict(zip(columns, row)) for row in rows]


def test_release_without_cutoff_publishes_all_facts_and_reconciles(spark, tmp_path):
    rows = trades(
        ("t1", "x", JANUARY),
        ("t2", "y", 2 * EXAMPLE_CUTOFF),
        ("t3", "y", 2 * EXAMPLE_CUTOFF),
    )
    sources = make_sources(spark, trades=rows)
    report = publish.publish_release(spark, sources, str(tmp_path))
    assert collect_sorted_rows(report.filter("table_name = 'all'"), "row_count") == [
        (2,)
    ]
    audit_df = reconcile.audit_row_counts(spark, sources, str(tmp_path / "example"))
    assert collect_sorted_rows(audit_df.filter("status <> 'PASS'")) == [
        ("trades", 3, 2, 1, 0, 0, 1, "EXPLAINED")
    ]


def test_audit_detects_series_mismatch_between_source_and_release(spark, tmp_path):
    def make_price_sources(**closes_by_market: list[float]):
        return make_market_sources(
            spark,
            *[
                make_binary_market(name, closes, [])
                for name, closes in closes_by_market.items()
            ],
        )

    publish.publish_release(
        spark, make_price_sources(a=[0.2, 0.4], b=[0.2, 0.4], c=[0.2]), str(tmp_path)
    )
    changed_sources = make_price_sources(
        a=[0.2, 0.4], b=[0.2, 0.5], c=[0.2, 0.2], d=[0.1]
    )
    audit_df = reconcile.audit_series(spark, changed_sources, str(tmp_path / "example"))
    assert collect_sorted_rows(
        audit_df, "market_id", "source_bars", "published_bars", "matches"
    ) == [
        ("a", 2, 2, True),
        ("b", 2, 2, False),
        ("c", 2, 1, False),
        ("d", 1, 0, False),
    ]


def test_late_arriving_rows_appear_only_in_next_release(spark, tmp_path):
    march = FEBRUARY + 29 * DAY
    first_root = tmp_path / "first"
    on_time_rows = trades(("t1", "x", JANUARY, JANUARY), ("t2", "y", FEBRUARY, march))
    late_rows = trades(
        ("t3", "z", JANUARY, march + 1), ("t4", "y", FEBRUARY, None), ("t5", "w", march)
    )
    publish.publish_next_release(
        spark, make_sources(spark, trades=on_time_rows), march, str(first_root)
    )
    before = read_folder_contents(first_root)

    sources = make_sources(spark, trades=on_time_rows + late_rows)
    second_root = tmp_path / "second"
    changes_df = publish.publish_next_release(
        spark, sources, march, str(first_root), str(second_root)
    )
    assert collect_sorted_rows(changes_df) == [
        ("trades", "2024-01", 1, 2, "grown"),
        ("trades", "2024-02", 1, 1, "same"),
        ("trades", "2024-03", 0, 1, "new"),
    ]
    assert read_folder_contents(first_root) == before
    for release in (first_root / "example", second_root / "example"):
        hashes = {
            path: sha256(path.read_bytes()) for path in release.rglob("*.parquet")
        }
        for path, digest in hashes.items():
            (manifest_entry,) = json.loads(
                path.with_name("_manifest.json").read_text()
            )["files"]
            assert (manifest_entry["path"], manifest_entry["sha256"]) == (
                path.name,
                digest,
            )
        summary = json.loads((release / publish.RELEASE_FILE).read_text())
        assert summary["snapshot_id"] == sha256(
            "".join(sorted(hashes.values())).encode()
        )


def test_next_release_builds_only_late_arriving_rows(spark, tmp_path, monkeypatch):
    columns = ["trade_id", "external_trade_id", "observed_at", "received_at"]
    on_time_rows = [("t1", "x", JANUARY, 1), ("t2", "y", JANUARY, 5)]
    late_rows = [
        ("t0", "x", JANUARY, 9),
        ("t3", "x", FEBRUARY, 9),
        ("t4", "x", FEBRUARY, None),
    ]
    trade_rows = [
        dict(zip(columns, trade))
        for trade in [*on_time_rows, *late_rows, ("t5", None, JANUARY, None)]
    ]
    built_ids = []
    original_build_trades = normalize.build_trades

    def spy_build_trades(df, *args):
        built_ids.extend(row.trade_id for row in df.collect())
        return original_build_trades(df, *args)

    monkeypatch.setattr(normalize, "build_trades", spy_build_trades)
    sources = make_sources(spark, trades=trade_rows)
    report = publish.publish_next_release(spark, sources, 5, second_out=str(tmp_path))
    assert collect_sorted_rows(report, "period", "first_rows", "second_rows") == [
        ("2024-01", 2, 3),
        ("2024-02", 0, 1),
    ]
    second_release_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "example/trades")), "trade_id"
    )
    assert (
        sorted(built_ids)
        == [trade_id for (trade_id,) in second_release_rows]
        == ["t1", "t2", "t3", "t5"]
    )
