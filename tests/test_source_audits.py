"""Tests that each audit rule detects the defect injected for it. All rows are synthetic."""

import pytest

from oddsledger.plans import source_audits as audits
from tests.support import DAY, FEBRUARY, JANUARY, make_sources, collect_sorted_rows

APRIL = FEBRUARY + 60 * DAY


def make_timestamped_row(timestamp: int, **columns) -> dict:
    timestamps = dict.fromkeys(
        ["observed_at", "source_timestamp", "received_at", "released_at"], timestamp
    )
    return {"instrument_id": "yes", "resolved_at": timestamp} | timestamps | columns


def make_bar(name: str, day: int, **columns) -> dict:
    defaults = {
        "bar_period": "1 day",
        "open": 0.5,
        "high": 0.6,
        "low": 0.4,
        "close": 0.5,
        "volume": 1,
    }
    return make_timestamped_row(
        JANUARY + day * DAY, price_bar_id=name, **defaults | columns
    )


@pytest.fixture(scope="module")
def sources(spark):
    def make_resolution(
        resolution_id: str,
        market_id: str,
        winner_id: str | None,
        timestamp: int,
        **columns
    ) -> dict:
        keys = {
            "resolution_id": resolution_id,
            "market_id": market_id,
            "winning_outcome_instrument_id": winner_id,
        }
        return make_timestamped_row(timestamp, **keys, **columns)

    market_by_instrument = {"yes": "m", "no": "m", "stray": "lost market"}
    return make_sources(
        spark,
        prediction_markets=[{"market_id": "m", "title": "see postgres://made-up"}],
        prediction_outcomes=[
            {"instrument_id": i, "market_id": m}
            for i, m in market_by_instrument.items()
        ],
        price_bars=[
            make_bar("first", 0),
            make_bar("revision", 0, close=0.55, released_at=JANUARY + 9),
            make_bar("early", 1, released_at=JANUARY),
            make_bar("untimed", 2, source_timestamp=None),
            make_bar("orphan", 3, instrument_id="lost"),
            make_bar("hourly", 4, instrument_id="lost", bar_period="1 hour"),
        ],
        trades=[
            make_timestamped_row(
                JANUARY, trade_id="t2", external_trade_id="x", price=0.5
            ),
            make_timestamped_row(
                JANUARY,
                trade_id="t1",
                external_trade_id="x",
                price=0.5,
                received_at=APRIL,
            ),
            make_timestamped_row(
                APRIL, trade_id="t3", external_trade_id="x", price=0.6, received_at=None
            ),
            make_timestamped_row(
                APRIL, trade_id="t4", instrument_id="lost", released_at=None
            ),
        ],
        resolutions=[
            make_resolution("r1", "m", "yes", JANUARY),
            make_resolution("r2", "m", "stray", FEBRUARY, released_at=JANUARY),
            make_resolution("r3", "gone", "lost", FEBRUARY + 1),
            make_resolution("r4", "m", None, FEBRUARY),
        ],
    )


def test_ohlc_audit_counts_violations_per_rule(spark):
    null_prices = dict.fromkeys(["open", "high", "low", "close"])
    defects = {
        "high_below_low": null_prices | {"high": 0.3, "low": 0.4},
        "high_below_open": {"open": 0.7},
        "high_below_close": {"close": 0.7},
        "low_above_open": {"open": 0.3},
        "low_above_close": {"close": 0.3},
        "negative_volume": {"volume": -1},
        "open_out_of_range": null_prices | {"open": 1.5},
        "high_out_of_range": {"high": 60},
        "low_out_of_range": {"low": -0.1},
        "close_out_of_range": null_prices | {"close": 1.001},
    }
    violation_counts = {rule: count for count, rule in enumerate(defects, 1)}
    bars = [
        make_bar(rule, day, **defects[rule])
        for rule in defects
        for day in range(violation_counts[rule])
    ]
    bars += [
        make_bar("flat", 0, high=0.5, low=0.5, volume=0),
        make_bar("widest", 0, high=1, low=0),
    ]
    bar_sources = make_sources(
        spark, price_bars=bars, prediction_outcomes=[{"instrument_id": "yes"}]
    )
    expected_summary = {
        "candle_count": 57,
        "bad_candles": 55,
        "min_price": -0.1,
        "max_price": 60,
    }
    assert (
        audits.audit_ohlc(spark, bar_sources).first().asDict()
        == violation_counts | expected_summary
    )


def test_detects_point_in_time_violations_rows_past_cutoff_and_month_gaps(
    spark, sources
):
    assert collect_sorted_rows(audits.audit_point_in_time(spark, sources)) == [
        ("candles_1d", 4, 1, 0, 1, 0, 0),
        ("resolutions", 4, 1, 0, 0, 0, 0),
        ("trades", 4, 0, 0, 0, 1, 1),
    ]
    assert collect_sorted_rows(audits.audit_cutoff(spark, sources, FEBRUARY)) == [
        ("candles_1d", 0, 4, 0),
        ("resolutions", 1, 3, 0),
        ("trades", 2, 2, 1),
    ]
    assert collect_sorted_rows(audits.audit_month_gaps(spark, sources)) == [
        ("trades", "2024-02", "2024-01", "2024-04"),
        ("trades", "2024-03", "2024-01", "2024-04"),
    ]


def test_detects_duplicates_revisions_and_conflicts(spark, sources):
    assert collect_sorted_rows(audits.audit_duplicates(spark, sources)) == [
        ("candles_1d", 4, 3, 1, 1, 2),
        ("markets", 1, 1, 0, 0, 1),
        ("resolutions", 4, 4, 0, 0, 1),
        ("trades", 3, 1, 2, 1, 3),
    ]
    clusters = audits.duplicate_trade_clusters(spark, sources)
    assert collect_sorted_rows(clusters) == [("x", 3, 2, "t2", JANUARY, APRIL, False)]
    revised = audits.revised_bars(spark, sources)
    assert collect_sorted_rows(revised) == [
        ("yes", JANUARY, 2, JANUARY, JANUARY + 9, 0.5, 0.55, True)
    ]
    conflicts = audits.conflicting_resolutions(spark, sources)
    assert collect_sorted_rows(conflicts) == [("m", 3, 2, 1, JANUARY, FEBRUARY)]


def test_detects_foreign_key_violations(spark, sources):
    assert collect_sorted_rows(audits.audit_foreign_keys(spark, sources)) == [
        ("candle_outcome", 5, 0, 1, 1),
        ("outcome_market", 3, 0, 1, 1),
        ("resolution_market", 4, 0, 1, 1),
        ("trade_outcome", 4, 0, 1, 1),
        ("winner_outcome", 4, 1, 1, 1),
    ]
    assert collect_sorted_rows(audits.orphan_rows(spark, sources)) == [
        ("candle_outcome", "orphan", "lost"),
        ("outcome_market", "stray", "lost market"),
        ("resolution_market", "r3", "gone"),
        ("trade_outcome", "t4", "lost"),
        ("winner_outcome", "r3", "lost"),
    ]
    assert collect_sorted_rows(audits.bar_population(spark, sources), "cnt") == [
        (1,),
        (4,),
        (5,),
    ]


def test_detects_secrets(spark, sources):
    report = audits.audit_secrets(spark, sources)
    assert collect_sorted_rows(report) == [
        ("prediction_markets", "title", "postgres://", 1)
    ]
