"""Tests for export file contents, resuming interrupted exports, and the credential guard."""

import gzip
import json
from dataclasses import asdict

import pytest
from pyspark.sql.functions import assert_true, col, lit, raise_error, when

from oddsledger.config import DEFAULT_CONFIG, ReleaseConfig
from oddsledger.operators.secrets import CredentialLeakError, fail_on_secret_leak
from oddsledger.plans import export, publish
from oddsledger.plans.records import export_records
from oddsledger.schemas import PUBLISHED_TABLES
from oddsledger.sources.commits import MARKER_NAME
from oddsledger.sources.monthly import MonthlyTable
from oddsledger.sources.waves import plan_waves
from tests.support import (
    DAY,
    FEBRUARY,
    JANUARY,
    read_folder_contents,
    make_sources,
    collect_sorted_rows,
)

# Fake credential containing a character that must be escaped in JSON.
CONFIG_WITH_CREDENTIAL = ReleaseConfig(credential='made-up"credential-for-this-test')


def trades(*timestamps: int) -> list[dict]:
    return [
        {"trade_id": f"t{ts}", "instrument_id": "i", "observed_at": ts}
        for ts in timestamps
    ]


def read_records(folder) -> list[dict]:
    files = sorted(folder.glob("part-*"))
    texts = [gzip.decompress(path.read_bytes()).decode() for path in files]
    return [json.loads(line) for text in texts for line in text.splitlines()]


def test_export_writes_sorted_records_with_all_columns_and_marker(spark, tmp_path):
    sources = make_sources(spark, trades=trades(JANUARY + 2, FEBRUARY, JANUARY + 1))
    export.export_tables(spark, sources, str(tmp_path), "trades")
    january_dir = tmp_path / "trades/year=2024/month=01"
    first, second = read_records(january_dir)
    assert list(first) == list(PUBLISHED_TABLES["trades"].columns)
    assert first["observed_at"] < second["observed_at"]
    assert (first["price"], first["external_ids"]) == (None, {})
    assert first["license"] == asdict(DEFAULT_CONFIG.license)
    marker = json.loads((january_dir / MARKER_NAME).read_text())
    assert marker["rows"] == 2 and marker["completed_at"].endswith(".000Z")


def test_export_is_compressed_to_under_a_tenth_of_raw_size(spark, tmp_path):
    sources = make_sources(spark, trades=trades(*range(JANUARY, JANUARY + 500)))
    export.export_credential_guard(
        spark, sources, str(tmp_path), CONFIG_WITH_CREDENTIAL
    )
    lines = MonthlyTable.raw_lines(spark, str(tmp_path), "trades").read().collect()
    stored_bytes = sum(map(len, read_folder_contents(tmp_path).values()))
    assert len(lines) == 500 and 10 * stored_bytes < sum(len(row.line) for row in lines)


def test_resume_skips_completed_months_and_overwrites_partial_month(spark, tmp_path):
    out = str(tmp_path / "an [odd] folder")
    year_dir = tmp_path / "an [odd] folder/trades/year=2024"
    export.export_tables(
        spark, make_sources(spark, trades=trades(JANUARY)), out, "trades"
    )
    january_files = read_folder_contents(year_dir / "month=01")
    (year_dir / "month=02").mkdir()
    # Simulate a truncated file left by an interrupted writer.
    (year_dir / "month=02/part-stopped.json").write_text('{"trade_id": "stale"}\n{"tra')

    sources = make_sources(spark, trades=trades(JANUARY, JANUARY + 1, FEBRUARY))
    assert collect_sorted_rows(
        export.export_tables(spark, sources, out, "trades", resume=True)
    ) == [
        ("trades", "2024-01", "skipped", 1),
        ("trades", "2024-02", "written", 1),
    ]
    assert read_folder_contents(year_dir / "month=01") == january_files
    assert [
        record["observed_at"] for record in read_records(year_dir / "month=02")
    ] == [FEBRUARY]

    overwrite_report = export.export_tables(spark, sources, out, "trades", resume=False)
    assert collect_sorted_rows(overwrite_report, "action", "marker_rows") == [
        ("written", 1),
        ("written", 2),
    ]


def test_resuming_uncompressed_export_compresses_only_new_months(spark, tmp_path):
    out = str(tmp_path)
    year_dir = tmp_path / "trades/year=2024"
    initial_sources = make_sources(spark, trades=trades(JANUARY))
    export.export_tables(spark, initial_sources, out, "trades", gzip=False)
    january_files = read_folder_contents(year_dir / "month=01")
    (uncompressed_path,) = year_dir.glob("month=01/part-*.json")
    assert json.loads(uncompressed_path.read_text())["observed_at"] == JANUARY

    sources = make_sources(spark, trades=trades(JANUARY, FEBRUARY))
    exported_df = export.export_trades(spark, sources, out)
    assert collect_sorted_rows(exported_df, "observed_at") == [(JANUARY,), (FEBRUARY,)]
    assert read_folder_contents(year_dir / "month=01") == january_files
    assert [path.suffix for path in year_dir.glob("month=02/part-*")] == [".gz"]


def test_month_removed_from_source_is_reported_as_stale(spark, tmp_path):
    for timestamps in ([JANUARY, FEBRUARY], [FEBRUARY]):
        sources = make_sources(spark, trades=trades(*timestamps))
        report = export.export_tables(spark, sources, str(tmp_path), "trades")
    assert collect_sorted_rows(report, "period", "action") == [
        ("2024-01", "stale"),
        ("2024-02", "written"),
    ]


def test_plan_waves_batches_consecutive_months_until_target_size():
    sizes = {"2024-03": 9, "2024-01": 2, "2024-02": 3, "2024-04": 1}
    assert plan_waves(sizes, 5) == [["2024-01", "2024-02"], ["2024-03"], ["2024-04"]]


@pytest.mark.parametrize("rows_per_task", [1, 250_000])
def test_failure_in_last_month_preserves_earlier_months(
    spark, tmp_path, settings, rows_per_task
):
    settings({"spark.oddsledger.rowsPerTask": rows_per_task})
    sources = make_sources(
        spark, trades=trades(*range(JANUARY, JANUARY + 366 * DAY, 4 * DAY))
    )
    records_df = export_records(sources, "trades", DEFAULT_CONFIG)
    fail_in_december = when(
        col("period") == "2024-12", raise_error("stopped")
    ).otherwise(col("venue"))
    with pytest.raises(Exception, match="stopped"):
        export.write_jsonl_monthly(
            records_df.withColumn("venue", fail_in_december), str(tmp_path), "trades"
        )
    files_before_rerun = read_folder_contents(tmp_path / "trades/year=2024")
    assert not any("month=12" in path for path in files_before_rerun)

    months = export.write_jsonl_monthly(records_df, str(tmp_path), "trades")
    assert [month.action for month in months] == ["skipped"] * 11 + ["written"]
    assert sum(month.rows for month in months) == 92
    assert (
        files_before_rerun.items()
        < read_folder_contents(tmp_path / "trades/year=2024").items()
    )


def test_unknown_table_raises_before_writing(spark, odd_folder, tmp_path):
    with pytest.raises(ValueError, match="unknown table"):
        export.export_tables(spark, odd_folder, str(tmp_path), "quotes")
    assert not read_folder_contents(tmp_path)


def test_failed_write_leaves_no_partial_files(spark, tmp_path):
    df = spark.range(100).withColumn("period", lit("2024-01"))
    failing_df = df.filter(assert_true(col("id") < 99, "stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        MonthlyTable(spark, str(tmp_path), "parquet", {"id": "bigint"}).write(
            failing_df
        )
    assert not read_folder_contents(tmp_path)


@pytest.mark.parametrize("job", [export.export_trades, publish.publish_trades])
@pytest.mark.parametrize("place", ["external_id_kind", "external_id_value"])
def test_credential_in_nested_value_aborts_entire_table_write(
    spark, tmp_path, job, place
):
    identifier = {
        "instrument_id": "leaky",
        "external_id_kind": "k",
        "external_id_value": "v",
    }
    sources = make_sources(
        spark,
        trades=[*trades(JANUARY), trades(FEBRUARY)[0] | {"instrument_id": "leaky"}],
        provider_instrument_ids=[
            identifier | {place: f"see {CONFIG_WITH_CREDENTIAL.credential_fragment}"}
        ],
    )
    with pytest.raises(CredentialLeakError) as exc_info:
        job(spark, sources, str(tmp_path), CONFIG_WITH_CREDENTIAL)
    assert "made-up" not in str(exc_info.value)
    assert not read_folder_contents(tmp_path)


def test_credential_guard_blocks_only_tables_containing_credential(spark, tmp_path):
    def make_resolution(resolved_at: int, evidence_uri: str) -> dict:
        keys = {"resolution_id": f"r{resolved_at}", "market_id": "m"}
        return keys | {"resolved_at": resolved_at, "evidence_uri": evidence_uri}

    sources = make_sources(
        spark,
        prediction_markets=[
            {"market_id": "m", "title": CONFIG_WITH_CREDENTIAL.credential.upper()}
        ],
        resolutions=[
            make_resolution(JANUARY, "clean"),
            make_resolution(FEBRUARY, CONFIG_WITH_CREDENTIAL.credential),
        ],
    )
    report = export.export_credential_guard(
        spark, sources, str(tmp_path), CONFIG_WITH_CREDENTIAL
    )
    assert {("markets", 0, False, 1), ("resolutions", 1, True, 0)} < set(
        collect_sorted_rows(report)
    )
    assert not any(
        b"made-up" in content for content in read_folder_contents(tmp_path).values()
    )
    decompressed = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.gz")
    ]
    assert decompressed and not any(b"made-up" in content for content in decompressed)


def test_credential_is_absent_from_query_plan_and_config_repr(spark, capsys):
    records_df = export_records(
        make_sources(spark, trades=trades(JANUARY)), "trades", CONFIG_WITH_CREDENTIAL
    )
    fail_on_secret_leak(records_df, CONFIG_WITH_CREDENTIAL.credential_fragment).explain(
        extended=True
    )
    assert "made-up" not in capsys.readouterr().out + repr(CONFIG_WITH_CREDENTIAL)
