"""Tests for single-pass monthly writes and crash recovery. All corruption is simulated."""

import gzip
import itertools
import json
import shutil

import pytest

from oddsledger.config import ReleaseConfig
from oddsledger.operators.secrets import CredentialLeakError
from oddsledger.plans import convert, export, manifests, publish, recovery
from oddsledger.sources import monthly, storage
from oddsledger.sources.commits import (
    MARKER_NAME,
    FILE_INDEX_NAME,
    REPLACED_FOLDER,
    IncompleteMonthError,
)
from oddsledger.sources.monthly import MonthlyTable, read_table
from oddsledger.sources.tables import Sources
from tests.support import (
    DAY,
    FEBRUARY,
    JANUARY,
    read_folder_contents,
    make_sources,
    make_parquet_bytes,
    collect_sorted_rows,
)

# Fake credential for tests.
CONFIG_WITH_CREDENTIAL = ReleaseConfig(credential="made-up-credential-for-this-test")


class Killed(BaseException):
    """Simulates a process kill by bypassing `except Exception` handlers and their cleanup."""


class FebruaryCommitFailure(MonthlyTable):
    def commit_month(self, staged, period):
        if period >= "2024-02":
            raise Killed
        return super().commit_month(staged, period)


@pytest.fixture(autouse=True)
def small_files(monkeypatch):
    monkeypatch.setattr(monthly, "MAX_ROWS_PER_FILE", 2)


def trades(*timestamps: int, **columns) -> list[dict]:
    return [{"trade_id": f"t{ts}", "observed_at": ts} | columns for ts in timestamps]


def make_two_month_sources(spark) -> Sources:
    return make_sources(
        spark, trades=trades(JANUARY, FEBRUARY, FEBRUARY + 1, FEBRUARY + 2)
    )


def make_fail_on_read_sources(spark) -> Sources:
    return Sources(spark, lambda table: pytest.fail(f"{table} was asked for"))


def make_row_counting_sources(spark, rows: list[dict]):
    """Return sources that block predicate pushdown and an accumulator counting trade rows read."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    trades_df = make_sources(spark, trades=rows)["trades"].coalesce(2)
    return (
        Sources.from_frames(
            spark, {"trades": trades_df.mapInArrow(count_rows, trades_df.schema)}
        ),
        rows_read,
    )


def read_trade_ids(folder) -> list[str]:
    files = folder.glob("trades/*/*/part-*.json.gz")
    return sorted(
        json.loads(line)["trade_id"] for path in files for line in gzip.open(path)
    )


@pytest.mark.parametrize("job", [export.export_trades, publish.publish_trades])
def test_writing_twelve_unsorted_months_reads_each_row_once(
    spark, tmp_path, settings, job
):
    settings({"spark.oddsledger.rowsPerTask": 1})
    timestamps = [JANUARY + i * 37 % 61 * 6 * DAY for i in range(61)]
    sources, rows_read = make_row_counting_sources(spark, trades(*timestamps))
    written_df = job(spark, sources, str(tmp_path), CONFIG_WITH_CREDENTIAL)
    assert rows_read.value == 61
    complete_df = recovery.get_month_states(spark, str(tmp_path)).filter(
        "state = 'complete'"
    )
    assert collect_sorted_rows(
        complete_df, "period", "row_count"
    ) == collect_sorted_rows(written_df.groupBy("period").count())
    assert complete_df.count() == 12 and [path.name for path in tmp_path.iterdir()] == [
        "trades"
    ]


@pytest.mark.parametrize("room", [1, 100])
def test_output_is_recounted_only_when_months_exceed_tracking_limit(
    spark, tmp_path, monkeypatch, room
):
    calls = []
    original_row_counts = MonthlyTable.row_counts
    monkeypatch.setattr(monthly, "_MONTHS_TALLIED", room)
    monkeypatch.setattr(
        MonthlyTable,
        "row_counts",
        lambda self: calls.append(1) or original_row_counts(self),
    )
    report = export.export_tables(
        spark, make_two_month_sources(spark), str(tmp_path), "trades"
    )
    assert collect_sorted_rows(report, "marker_rows") == [(1,), (3,)] and len(
        calls
    ) == (room == 1)


def test_credential_leak_commits_no_month_even_after_unrelated_failure(
    spark, tmp_path, monkeypatch
):
    original_save = MonthlyTable._save
    attempts = itertools.count()

    def fail_first_save(*args):
        if next(attempts) == 0:
            raise OSError("the store is away")
        return original_save(*args)

    monkeypatch.setattr(MonthlyTable, "_save", fail_first_save)
    leaking_trades = trades(FEBRUARY, side=CONFIG_WITH_CREDENTIAL.credential)
    sources = make_sources(spark, trades=trades(JANUARY) + leaking_trades)
    with pytest.raises(CredentialLeakError):
        export.export_trades(spark, sources, str(tmp_path), CONFIG_WITH_CREDENTIAL)
    assert not read_folder_contents(tmp_path)


@pytest.fixture
def stopped(spark, tmp_path):
    """Return the directory of an export killed before it replaced an existing February partition."""
    folder = tmp_path / "stopped"
    target = str(folder), "trades"
    export.export_tables(
        spark, make_sources(spark, trades=trades(FEBRUARY + 9)), *target
    )
    with pytest.raises(Killed):
        export.export_tables(
            spark,
            make_two_month_sources(spark),
            *target,
            table_type=FebruaryCommitFailure,
        )
    return folder


def test_killed_export_resumes_without_reading_sources(spark, stopped):
    states = recovery.get_month_states(spark, str(stopped))
    assert collect_sorted_rows(states, "state", "row_count") == [
        ("complete", 1),
        ("staged", 3),
    ]
    assert collect_sorted_rows(
        recovery.find_untracked_folders(spark, str(stopped)), "kind"
    ) == [("staged",)]
    old_files = set(read_folder_contents(stopped / "trades/year=2024/month=02").items())
    report = export.export_tables(
        spark, make_fail_on_read_sources(spark), str(stopped), "trades", resume=True
    )
    assert collect_sorted_rows(report, "action", "marker_rows") == [
        ("skipped", 1),
        ("written", 3),
    ]
    assert len(read_trade_ids(stopped)) == 4

    untracked_df = recovery.find_untracked_folders(spark, str(stopped))
    assert collect_sorted_rows(untracked_df, "kind") == [("abandoned",), ("replaced",)]
    replaced_files = read_folder_contents(stopped / REPLACED_FOLDER)
    assert all(path.endswith(".replaced") for path in replaced_files)
    assert {content for name, content in old_files if name.startswith("part-")} <= set(
        replaced_files.values()
    )
    march_sources = make_sources(spark, trades=trades(FEBRUARY + 40 * DAY))
    rerun_report = export.export_tables(
        spark, march_sources, str(stopped), "trades", resume=True
    )
    assert [row.action for row in rerun_report.collect()] == [
        "skipped",
        "skipped",
        "written",
    ]


@pytest.mark.parametrize("can_rename", [True, False])
def test_commit_recovers_from_crash_at_every_step(
    spark, stopped, tmp_path, monkeypatch, can_rename
):
    monkeypatch.setattr(storage, "can_rename", lambda _: can_rename)
    expected = sorted(
        f"t{ts}" for ts in (JANUARY, FEBRUARY, FEBRUARY + 1, FEBRUARY + 2)
    )
    for max_steps in itertools.count():
        folder, steps = shutil.copytree(stopped, tmp_path / str(max_steps)), []
        table = MonthlyTable.json_lines(spark, str(folder), "trades")

        def inject_crash(func):
            def wrapper(*args):
                steps.append(args)
                if len(steps) > max_steps:
                    raise Killed
                return func(*args)

            return wrapper

        with monkeypatch.context() as patch:
            for name in ("move_file", "write_bytes"):
                patch.setattr(storage, name, inject_crash(getattr(storage, name)))
            try:
                table.recover()
                break
            except (Killed, RuntimeError) as exc:
                # A task killed while moving files surfaces as a RuntimeError instead.
                assert "Killed" in repr(exc) + str(exc.__cause__)
                completed = table.completed()
        # If February has a completion marker, its data is either all old or all new.
        assert len(completed) == 1 or sum(completed.values()) == len(
            read_trade_ids(folder)
        )
        table.recover()
        assert (
            table.completed() == {"2024-01": 1, "2024-02": 3}
            and read_trade_ids(folder) == expected
        )
    assert max_steps >= 6 and read_trade_ids(folder) == expected and not table.staged()


def test_resume_rewrites_month_with_missing_staged_files(spark, tmp_path):
    out = str(tmp_path / "out")
    with pytest.raises(Killed):
        export.export_tables(
            spark,
            make_two_month_sources(spark),
            out,
            "trades",
            table_type=FebruaryCommitFailure,
        )
    ignore_second_file = shutil.ignore_patterns("*c001.json.gz")
    folder = shutil.copytree(out, tmp_path / "copy", ignore=ignore_second_file)
    assert collect_sorted_rows(
        recovery.commit_staged(spark, str(folder)), "period"
    ) == [("2024-01",)]
    report = export.export_tables(
        spark, make_two_month_sources(spark), str(folder), "trades", resume=True
    )
    assert collect_sorted_rows(report, "action", "marker_rows") == [
        ("skipped", 1),
        ("written", 3),
    ]
    assert len(read_trade_ids(folder)) == 4


def test_killed_release_is_finalized_without_reading_sources(spark, tmp_path):
    sources = make_sources(
        spark, prediction_markets=[{"market_id": "m"}], trades=trades(JANUARY, FEBRUARY)
    )
    root = str(tmp_path)
    release_dir = tmp_path / "example"
    with pytest.raises(Killed):
        publish.publish_release(
            spark, sources, root, plain=True, table_type=FebruaryCommitFailure
        )
    january_files = read_folder_contents(release_dir / "trades/2024/01")
    assert publish.release_id(spark, str(release_dir)) is None
    assert not [*release_dir.rglob("_manifest.json")]

    report = publish.publish_release(
        spark, make_fail_on_read_sources(spark), str(tmp_path)
    )
    assert collect_sorted_rows(
        report.filter("table_name = 'all'"), "row_count", "partition_count"
    ) == [(3, 3)]
    assert (
        january_files.items()
        < read_folder_contents(release_dir / "trades/2024/01").items()
    )
    assert (
        len([*release_dir.rglob("*.parquet")])
        == len([*release_dir.glob("*/????/??/*.parquet")])
        == 3
    )


@pytest.mark.parametrize("plain", [False, True])
@pytest.mark.parametrize("also_lost", [MARKER_NAME, "nothing else"])
def test_month_with_missing_files_is_reconverted(spark, tmp_path, plain, also_lost):
    def ignore_some_february_files(folder: str, names: list[str]) -> list[str]:
        ignored = [name for name in names if "c001" in name or name == also_lost]
        return ignored if folder.endswith("02") else []

    raw = str(tmp_path / "raw")
    export.export_tables(spark, make_two_month_sources(spark), raw, "trades")
    convert.convert_tables(spark, raw, str(tmp_path / "whole"), "trades", plain=plain)
    out = str(
        shutil.copytree(
            tmp_path / "whole", tmp_path / "out", ignore=ignore_some_february_files
        )
    )
    assert collect_sorted_rows(recovery.get_month_states(spark, out), "state") == [
        ("complete",),
        ("partial",),
    ]
    report = convert.convert_tables(spark, raw, out, "trades")
    assert collect_sorted_rows(report, "action", "row_count") == [
        ("converted", 3),
        ("kept", 1),
    ]
    trade_ids = collect_sorted_rows(read_table(spark, out, "trades"), "trade_id")
    assert len(trade_ids) == len(set(trade_ids)) == 4


@pytest.mark.parametrize("damage", ["still staged", "file lost"])
def test_convert_rejects_incompletely_exported_month(spark, stopped, tmp_path, damage):
    raw, out = str(stopped), str(tmp_path / "out")
    if damage == "file lost":
        recovery.commit_staged(spark, raw)
        ignore_second_file = shutil.ignore_patterns("*c001.json.gz")
        raw = str(shutil.copytree(raw, tmp_path / "raw", ignore=ignore_second_file))
    with pytest.raises(IncompleteMonthError, match="trades 2024-02"):
        convert.convert_tables(spark, raw, out, "trades")
    report = convert.convert_tables(spark, raw, out, "trades", keep_going=True)
    assert collect_sorted_rows(report, "action", "row_count") == [
        ("failed", 0),
        ("kept", 1),
    ]
    export.export_tables(
        spark, make_two_month_sources(spark), raw, "trades", resume=True
    )
    report = convert.convert_tables(spark, raw, out, "trades")
    assert collect_sorted_rows(report, "action", "row_count") == [
        ("converted", 3),
        ("kept", 1),
    ]


def test_gzipped_jsonl_is_batched_by_uncompressed_size(spark, tmp_path, monkeypatch):
    batches, raw = [], str(tmp_path / "raw")

    class BatchRecordingTable(MonthlyTable):
        def finish(self, rows, periods):
            batches.append(periods)
            return super().finish(rows, periods)

    monkeypatch.setattr(monthly, "MAX_ROWS_PER_FILE", 1000)
    monkeypatch.setattr(convert, "wave_rows", lambda _: 50)
    sources = make_sources(
        spark, trades=trades(*range(JANUARY, JANUARY + 1000), FEBRUARY)
    )
    export.export_tables(spark, sources, raw, "trades", gzip=True)
    convert.convert_tables(
        spark, raw, str(tmp_path / "out"), "trades", table_type=BatchRecordingTable
    )
    assert batches == [["2024-01"], ["2024-02"]]


@pytest.mark.parametrize("second_file", [None, b"cut"])
def test_write_manifests_rejects_partial_month(spark, tmp_path, second_file):
    valid_parquet = make_parquet_bytes("trades", [{}])
    file_index = {
        "run": "r",
        "files": dict.fromkeys(["a.parquet", "b.parquet"], len(valid_parquet)),
    }
    for month, second_content in (("01", valid_parquet), ("02", second_file)):
        folder = (tmp_path / "venue/trades/2024" / month).as_uri()
        storage.write_json(f"{folder}/_files.json", file_index)
        storage.write_bytes(f"{folder}/a.parquet", valid_parquet)
        if second_content is not None:
            storage.write_bytes(f"{folder}/b.parquet", second_content)
    with pytest.raises(IncompleteMonthError, match="venue trades 2024-02: b.parquet"):
        manifests.write_manifests(spark, str(tmp_path), "trades")
    assert not [*tmp_path.rglob("_manifest.json")]
    january_result = manifests.write_manifests(
        spark, str(tmp_path), "trades", "2024-01"
    )
    assert collect_sorted_rows(january_result.manifests, "total_row_count") == [(2,)]


def test_month_with_corrupt_file_index_is_partial_until_rewritten(spark, tmp_path):
    release_dir = tmp_path / "venue"
    publish.publish_trades(spark, make_two_month_sources(spark), str(release_dir))
    index_path = release_dir / "trades/year=2024/month=02" / FILE_INDEX_NAME
    for corrupt_content in (b"", b"[]", b"\xff", index_path.read_bytes()[:-1]):
        index_path.write_bytes(corrupt_content)
        assert MonthlyTable.parquet(spark, str(release_dir), "trades").unfinished() == {
            "2024-02"
        }
    with pytest.raises(
        IncompleteMonthError, match=f"trades 2024-02: {FILE_INDEX_NAME}"
    ):
        manifests.write_manifests(spark, str(tmp_path), "trades")
    assert (
        publish.publish_trades(
            spark, make_two_month_sources(spark), str(release_dir)
        ).count()
        == 4
    )
    assert (
        collect_sorted_rows(recovery.get_month_states(spark, str(release_dir)), "state")
        == [("complete",)] * 2
    )


def test_convert_rejects_month_with_fewer_lines_than_marker_count(spark, tmp_path):
    def write_raw_month(month: str, line_count: int) -> None:
        uri = (tmp_path / "raw/trades/2024" / month / "data.jsonl").as_uri()
        storage.write_bytes(
            uri, b"".join(b'{"trade_id": "t%d"}\n' % n for n in range(line_count))
        )
        storage.write_json(f"{uri}.done", {"rows": 3})

    convert_args = spark, str(tmp_path / "raw"), str(tmp_path / "out"), "trades"
    write_raw_month("01", 3)
    write_raw_month("02", 2)
    report = convert.convert_tables(*convert_args, keep_going=True)
    assert collect_sorted_rows(report, "action", "row_count") == [
        ("converted", 3),
        ("failed", 0),
    ]
    write_raw_month("02", 0)
    with pytest.raises(IncompleteMonthError, match="2024-02 has 0 of 3 lines"):
        convert.convert_tables(*convert_args)
    write_raw_month("02", 3)
    report = convert.convert_tables(*convert_args)
    assert collect_sorted_rows(report, "action", "row_count") == [
        ("converted", 3),
        ("kept", 3),
    ]


def test_externally_written_months_are_validated_against_manifests(spark, tmp_path):
    manifest_entries = {
        "01": ("a.parquet", 4),
        "02": ("a.parquet", 5),
        "03": ("b.parquet", 4),
        "04": (),
    }
    for month, entry in manifest_entries.items():
        folder = (tmp_path / "trades/2024" / month).as_uri()
        storage.write_bytes(f"{folder}/a.parquet", b"PAR1")
        files = [dict(zip(["path", "size_bytes"], entry))]
        storage.write_json(f"{folder}/_manifest.json", {"files": files})
    states = collect_sorted_rows(
        recovery.get_month_states(spark, str(tmp_path)), "period", "state"
    )
    assert [state for _, state in states] == [
        "unmarked",
        "partial",
        "partial",
        "unmarked",
    ]


def test_externally_written_plain_layout_is_resumed_from_sources(spark, tmp_path):
    external_files = {
        "raw/trades/2024/01/data.jsonl": b"{}\n" * 7,
        "raw/trades/2024/01/data.jsonl.done": b'{"rows": 7}',
        "raw/trades/2024/02/data.jsonl": b'{}\n{"cut',
        "raw/trades/2024/02/data.jsonl.done": b'{"ro',
        "release/trades/2024/01/part-0000.parquet": make_parquet_bytes(
            "trades", [{}] * 7
        ),
    }
    for path, content in external_files.items():
        storage.write_bytes((tmp_path / path).as_uri(), content)
    for job, name in (
        (export.export_trades, "raw"),
        (publish.publish_trades, "release"),
    ):
        january_files = read_folder_contents(tmp_path / name / "trades/2024/01")
        written_df = job(spark, make_two_month_sources(spark), str(tmp_path / name))
        assert collect_sorted_rows(written_df.groupBy("period").count()) == [
            ("2024-01", 7),
            ("2024-02", 3),
        ]
        assert read_folder_contents(tmp_path / name / "trades/2024/01") == january_files
        assert [path.name for path in (tmp_path / name / "trades").iterdir()] == [
            "2024"
        ]
