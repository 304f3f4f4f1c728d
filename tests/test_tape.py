"""Tests for trade deduplication and for separating genuine trades from derived marks."""

import pytest

from oddsledger.operators.trades import dedupe_trades, with_period
from oddsledger.plans import tape
from tests.support import FEBRUARY, JANUARY, make_sources, collect_sorted_rows


def make_trade_sources(spark, *trades: tuple):
    columns = ["trade_id", "external_trade_id", "observed_at", "received_at"]
    return make_sources(spark, trades=[dict(zip(columns, trade)) for trade in trades])


def ids(trades) -> list[str]:
    return [trade_id for (trade_id,) in collect_sorted_rows(trades, "trade_id")]


def test_dedupe_keeps_earliest_received_trade_per_month_or_globally(spark):
    sources = make_trade_sources(
        spark,
        ("t0", "x", JANUARY, None),
        ("t1", "x", JANUARY, 20),
        ("t3", "x", JANUARY, 10),
        ("t2", "x", JANUARY, 10),
        ("t5", "x", FEBRUARY, 30),
        ("t6", None, JANUARY, 10),
        ("t7", None, JANUARY, 10),
    )
    trades = with_period(sources["trades"])
    assert ids(dedupe_trades(trades)) == ["t2", "t5", "t6", "t7"]
    assert ids(dedupe_trades(trades, "global")) == ["t2", "t6", "t7"]
    with pytest.raises(ValueError, match="scope"):
        dedupe_trades(trades, "year")


def test_trade_is_dropped_when_its_id_matches_an_earlier_marks_external_id(spark):
    sources = make_trade_sources(
        spark,
        ("t1", "mark-1", JANUARY, 1),
        ("mark-1", None, JANUARY, 2),
        ("mark-2", None, JANUARY, 2),
        ("t2", "MARK-1", JANUARY, 3),
    )
    assert ids(tape.genuine_trades(spark, sources)) == ["mark-2", "t2"]


def test_invalid_polls_are_quarantined(spark, odd_folder, tmp_path):
    tape.marks_from_polls(spark, odd_folder, invalid_out=str(tmp_path / "invalid"))
    invalid_df = spark.read.parquet(str(tmp_path / "invalid"))
    assert {row.last_price for row in invalid_df.collect()} == {"0.5x", "-1", "", None}
