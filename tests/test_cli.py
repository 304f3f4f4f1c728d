"""End-to-end CLI tests, from source tables to an audited release and its reports."""

import re
import shutil

import pytest

from oddsledger.cli import EXIT_ISSUES_FOUND, main
from tests.support import (
    FEBRUARY,
    JANUARY,
    make_binary_market,
    collect_sorted_rows,
    write_sources,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path):
    timestamps = dict.fromkeys(["source_timestamp", "received_at"], [JANUARY] * 2)
    market = make_binary_market("m", [0.6, 0.75], [FEBRUARY], **timestamps)
    market["resolutions"][0] |= dict.fromkeys(["received_at", "released_at"], FEBRUARY)
    return write_sources(tmp_path, **market)


def test_export_convert_manifests_pipeline_passes_audit(source, tmp_path, capsys):
    raw_dir = str(tmp_path / "raw")
    root = str(tmp_path / "releases")
    assert main(["export", source, raw_dir, "--venue", "demo"]) == 0
    assert main(["convert", raw_dir, f"{root}/demo"]) == 0
    assert main(["audit", root]) == EXIT_ISSUES_FOUND
    filter_args = ["--table", "candles_1d", "--month", "2024-01"]
    ids = []
    for command in (
        ["manifests", root],
        ["snapshot", root],
        ["snapshot", root, *filter_args],
    ):
        capsys.readouterr()
        assert main(command) == 0
        ids.append(set(re.findall("[0-9a-f]{64}", capsys.readouterr().out)))
    assert len(ids[1] | ids[2]) == 2 and ids[1] | ids[2] < ids[0]
    assert main(["audit", root]) == 0
    assert capsys.readouterr().out.count("CLEAN") == 10


def test_report_and_sql_commands_run_on_published_release(
    spark, source, tmp_path, capsys
):
    root = str(tmp_path / "releases")
    report_path = str(tmp_path / "curve")
    main(["publish", source, root])
    report_args = ["report", "calibration_curve", f"release:{root}/example"]
    main([*report_args, "--set", "gate=released_at", "--save", report_path])
    assert collect_sorted_rows(spark.read.parquet(report_path)) == [
        ("70-80%", 1, 1.0, 0.75)
    ]
    main(["sql", f"{root}/example", "SELECT sum(close) FROM candles_1d"])
    assert "1.35" in capsys.readouterr().out


def test_stream_requires_catalog_and_processes_inbox_files(source, tmp_path, capsys):
    (tmp_path / "inbox/resolutions").mkdir(parents=True)
    shutil.copy(f"{source}/resolutions.parquet", tmp_path / "inbox/resolutions")
    command = [
        "stream",
        "market_status",
        str(tmp_path / "inbox"),
        str(tmp_path / "state"),
    ]
    with pytest.raises(ValueError, match="needs the catalog"):
        main(command)
    main([*command, "--catalog", source])
    assert "m-r0" in capsys.readouterr().out


def test_audit_raises_on_empty_directory(tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["audit", str(tmp_path)])


def test_reproduce_builds_release_and_status_detects_partial_month(
    source, tmp_path, capsys
):
    release_dir = tmp_path / "releases/example"
    assert main(["reproduce", source, str(release_dir.parent)]) == 0
    stdout = capsys.readouterr().out
    assert re.search("release [0-9a-f]{64}", stdout) and "candles_1d/2024/01" in stdout
    assert (
        main(["status", str(release_dir)]) == main(["recover", str(release_dir)]) == 0
    )
    # Truncate a data file to simulate a failed copy.
    next(release_dir.glob("candles_1d/*/*/*.parquet")).write_bytes(b"")
    assert main(["status", str(release_dir)]) == EXIT_ISSUES_FOUND
    assert "partial" in capsys.readouterr().out


def test_cut_creates_release_from_streamed_trades(tmp_path, capsys):
    source = write_sources(tmp_path, trades=[{"trade_id": "t", "observed_at": JANUARY}])
    (tmp_path / "inbox/trades").mkdir(parents=True)
    shutil.copy(f"{source}/trades.parquet", tmp_path / "inbox/trades")
    state_dir = str(tmp_path / "state")
    root = tmp_path / "releases"
    with pytest.raises(FileNotFoundError):
        main(["cut", state_dir, str(root)])
    main(
        [
            "stream",
            "publish_trades",
            str(tmp_path / "inbox"),
            state_dir,
            "--catalog",
            source,
        ]
    )
    assert main(["cut", state_dir, str(root)]) == 0
    assert (root / "example/trades/2024/01/_manifest.json").exists()
