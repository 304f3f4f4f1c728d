"""Tests for JSONL-to-Parquet conversion. All input is synthetic, much of it deliberately malformed."""

import json

import pyarrow.parquet as pq
import pytest

from oddsledger.plans import convert, export, publish
from oddsledger.schemas import PUBLISHED_TABLES, to_arrow_schema
from oddsledger.sources import storage
from oddsledger.sources.monthly import MonthlyTable, read_table
from tests.support import (
    assert_same_rows,
    read_folder_contents,
    make_parquet_bytes,
    collect_sorted_rows,
)

MALFORMED_LINES = [
    '{"trade_id": "cut',
    "{'trade_id': 'x'}",
    "[1]",
    "null",
    '{"a": 1} {"b": 2}',
    '"text"',
]
MALFORMED_LINES += ['{"trade_id":"x"}],"z":[1']


def write_raw_jsonl(raw_dir, table: str, month: str, *lines: str | dict) -> None:
    folder = raw_dir / table / month
    folder.mkdir(parents=True)
    serialized = [line if isinstance(line, str) else json.dumps(line) for line in lines]
    (folder / "data.jsonl").write_text("\n".join(serialized) + "\n")


def place(folder, files: dict[str, bytes]) -> None:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)


def collect_report_results(report) -> list[tuple]:
    return collect_sorted_rows(
        report, "period", "action", "row_count", "unreadable_files"
    )


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_report_counts_blank_malformed_duplicate_and_written_lines(spark, raw, out):
    def make_duplicate(trade_id: str, received_at: object) -> dict:
        return {
            "trade_id": trade_id,
            "external_trade_id": "x",
            "received_at": received_at,
        }

    duplicates = [
        make_duplicate("t1", 100),
        make_duplicate("t3", 20),
        make_duplicate("t2", "20"),
        make_duplicate("t0", "5x"),
    ]
    null_key_trades = [{"trade_id": "t6"}, {"trade_id": "t7"}]
    write_raw_jsonl(
        raw,
        "trades",
        "2024/01",
        *duplicates,
        "",
        " \t",
        *MALFORMED_LINES,
        *null_key_trades,
    )
    write_raw_jsonl(raw, "trades", "2024/02", make_duplicate("t5", 300))
    write_raw_jsonl(raw, "trades", "2024/03", "nothing usable")

    assert collect_sorted_rows(convert.convert_tables(spark, str(raw), str(out))) == [
        ("trades", "2024-01", "converted", 15, 2, 7, 3, 3, 0),
        ("trades", "2024-02", "converted", 1, 0, 0, 0, 1, 0),
        ("trades", "2024-03", "converted", 1, 0, 1, 0, 0, 0),
    ]
    converted_df = read_table(spark, str(out), "trades")
    assert collect_sorted_rows(converted_df, "trade_id") == [
        ("t2",),
        ("t5",),
        ("t6",),
        ("t7",),
    ]
    quarantined_df = MonthlyTable.raw_lines(
        spark, str(out / "rejected"), "trades"
    ).read(["2024-01"])
    assert sorted(row.line for row in quarantined_df.collect()) == sorted(
        MALFORMED_LINES
    )
    valid_df, rejected_df = convert.read_jsonl(spark, str(raw), "trades")
    assert (valid_df.count(), rejected_df.count()) == (7, len(MALFORMED_LINES) + 1)


def test_output_has_published_schema_and_valid_json_columns(spark, raw, out):
    market = {
        "market_id": "m",
        "total_volume_usd": "12.5",
        "created_at": "2024-01-01T00:00:00+02:00",
        "external_ids": {"token_id": 10**76},
        "outcomes": [{"label": 'say "yes" 😀', "sort_order": None}],
        "license": "plain text",
        "unknown": 1,
    }
    write_raw_jsonl(raw, "markets", "2024/01", market)
    convert.convert_tables(spark, str(raw), str(out), "markets")

    (path,) = out.rglob("*.parquet")
    parquet_file = pq.ParquetFile(path)
    assert parquet_file.schema_arrow == to_arrow_schema(
        PUBLISHED_TABLES["markets"].columns
    )
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
    (row,) = parquet_file.read().to_pylist()
    assert (row["total_volume_usd"], row["created_at"]) == (12.5, market["created_at"])
    assert json.loads(row["external_ids"]) == {"token_id": str(10**76)}
    assert json.loads(row["outcomes"]) == market["outcomes"]
    assert (json.loads(row["license"]), row["resolution"]) == ("plain text", None)


def test_completed_months_are_counted_but_not_rewritten(spark, raw, out, caplog):
    def run_convert(**filters) -> list[tuple]:
        report = convert.convert_tables(spark, str(raw), str(out), **filters)
        return collect_sorted_rows(report, "period", "action", "row_count")

    write_raw_jsonl(raw, "outcomes", "2024/01", {}, {})
    write_raw_jsonl(raw, "outcomes", "2024/02", {})
    assert run_convert(month="2024-01") == [("2024-01", "converted", 2)]
    january_files = read_folder_contents(out / "outcomes/year=2024/month=01")
    assert run_convert() == [("2024-01", "kept", 2), ("2024-02", "converted", 1)]
    assert read_folder_contents(out / "outcomes/year=2024/month=01") == january_files

    files_before_rerun = read_folder_contents(out)
    assert run_convert() == [("2024-01", "kept", 2), ("2024-02", "kept", 1)]
    assert read_folder_contents(out) == files_before_rerun
    assert "trades has no exported lines" in caplog.text


def test_export_then_convert_matches_direct_publish(
    spark, odd_folder, raw, out, tmp_path
):
    export.export_tables(spark, odd_folder, str(raw))
    convert.convert_tables(spark, str(raw), str(out))
    publish.publish_release(spark, odd_folder, str(tmp_path / "direct"), cutoff=None)
    for table in PUBLISHED_TABLES:
        published_df = read_table(spark, str(tmp_path / "direct/example"), table)
        assert_same_rows(read_table(spark, str(out), table), published_df)


def test_unmarked_months_are_kept_if_readable_and_otherwise_reconverted(
    spark, raw, out
):
    valid_parquet = make_parquet_bytes("outcomes", [{}] * 3)
    year_dir = out / "outcomes/year=2024"
    place(
        year_dir,
        {
            "month=01/a.parquet": valid_parquet,
            "month=02/a.parquet": valid_parquet[:-9],
            "month=03/.x": b"",
        },
    )
    for month, line in (("01", {}), ("02", {}), ("03", "nothing usable")):
        write_raw_jsonl(raw, "outcomes", f"2024/{month}", line)
    assert collect_report_results(
        convert.convert_tables(spark, str(raw), str(out))
    ) == [
        ("2024-01", "kept", 3, 0),
        ("2024-02", "converted", 1, 0),
        ("2024-03", "converted", 0, 0),
    ]
    assert (year_dir / "month=01/a.parquet").read_bytes() == valid_parquet
    completed = MonthlyTable.parquet(spark, str(out), "outcomes").completed()
    assert completed == {"2024-01": 3, "2024-02": 1, "2024-03": 0}


def test_plain_layout_conversion_continues_past_failed_month(spark, raw, out):
    class MarchWriteFailure(MonthlyTable):
        def replace_months(self, rows, constants=None):
            failing_df = rows.filter("assert_true(period <> '2024-03') IS NULL")
            return super().replace_months(failing_df, constants)

    valid_parquet = make_parquet_bytes("outcomes", [{}] * 3)
    existing_files = {
        "01/a.parquet": valid_parquet,
        "01/cut.parquet": valid_parquet[:-9],
        "04/notes.txt": b"",
    }
    place(out / "outcomes/2024", existing_files)
    for month in range(1, 6):
        write_raw_jsonl(
            raw, "outcomes", f"2024/0{month}", {} if month < 5 else "nothing usable"
        )
    convert_args = spark, str(raw), str(out)
    first_report = convert.convert_tables(
        *convert_args, keep_going=True, table_type=MarchWriteFailure
    )
    assert collect_report_results(first_report) == [
        ("2024-01", "kept", 3, 1),
        ("2024-02", "converted", 1, 0),
        ("2024-03", "failed", 0, 0),
        ("2024-04", "converted", 1, 0),
        ("2024-05", "converted", 0, 0),
    ]
    written_files = read_folder_contents(out / "outcomes")
    assert {path[:7] for path in written_files} == {
        "2024/01",
        "2024/02",
        "2024/04",
        "2024/05",
    }
    assert existing_files.items() < read_folder_contents(out / "outcomes/2024").items()

    rerun_report = convert.convert_tables(*convert_args)
    assert collect_report_results(rerun_report.filter("action <> 'kept'")) == [
        ("2024-03", "converted", 1, 0)
    ]
    assert written_files.items() < read_folder_contents(out / "outcomes").items()
    assert read_table(spark, str(out), "outcomes", "2024-03").count() == 1


def test_staged_plain_layout_months_are_recovered_after_interruption(
    spark, raw, out, monkeypatch
):
    def fail_move(*_) -> None:
        raise RuntimeError("stopped")

    write_raw_jsonl(raw, "outcomes", "2024/01", {}, {})
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(storage, "move_folder", fail_move)
        convert.convert_tables(spark, str(raw), str(out), plain=True)
    rerun_report = convert.convert_tables(spark, str(raw), str(out), plain=True)
    assert collect_report_results(rerun_report) == [("2024-01", "kept", 2, 0)]


def test_partition_path_conflict_fails_only_that_month_without_duplicates(
    spark, raw, out
):
    place(out, {"outcomes/2024/02": b"in the way"})
    for month in ("01", "02", "03"):
        write_raw_jsonl(raw, "outcomes", f"2024/{month}", {})
    report = convert.convert_tables(spark, str(raw), str(out), keep_going=True)
    assert [action for _, action, *_ in collect_report_results(report)] == [
        "converted",
        "failed",
        "converted",
    ]
    assert (
        len(list(out.rglob("*.parquet")))
        == read_table(spark, str(out), "outcomes").count()
        == 2
    )


def test_jsonl_marker_does_not_mark_parquet_month_complete(spark, raw, out):
    place(
        out / "outcomes/2024/01",
        {"data.jsonl": b"{}", "data.jsonl.done": b'{"rows": 7}'},
    )
    write_raw_jsonl(raw, "outcomes", "2024/01", {})
    report = convert.convert_tables(spark, str(raw), str(out))
    assert collect_report_results(report) == [("2024-01", "converted", 1, 0)]
