"""Test point-in-time views, calibration, trade tape and price dynamics on hand-computed examples."""

import math
from datetime import date

import pytest

from oddsledger.plans import calibration, dynamics, overview, point_in_time, tape
from tests.support import (
    DAY,
    JANUARY,
    make_binary_market,
    make_sources,
    collect_sorted_rows,
    make_market_sources,
)


def day_to_epoch_seconds(day: float) -> int:
    return JANUARY + int(day * DAY)


def january_date(day: int) -> date:
    return date(2024, 1, day + 1)


def trade(name: str, day: float, price: float, **columns) -> dict:
    defaults = {
        "trade_id": name,
        "instrument_id": "m-yes",
        "observed_at": day_to_epoch_seconds(day),
        "price": price,
    }
    return defaults | columns


@pytest.fixture
def delayed():
    """A market with three daily bars, the second released last, and a resolution released on day 9."""
    market = make_binary_market(
        "m",
        [0.1, 0.2, 0.3],
        [day_to_epoch_seconds(3)],
        released_at=[
            day_to_epoch_seconds(0),
            day_to_epoch_seconds(4),
            day_to_epoch_seconds(2),
        ],
    )
    market["prediction_markets"][0]["created_at"] = "2024-01-01T00:00:00Z"
    market["resolutions"][0]["released_at"] = day_to_epoch_seconds(9)
    return market


def test_catalog_includes_only_data_released_by_cutoff(spark, delayed):
    def get_catalog_as_of(day: int) -> list[tuple]:
        catalog_df = point_in_time.catalog_known_at(
            spark, make_market_sources(spark, delayed), day_to_epoch_seconds(day)
        )
        return collect_sorted_rows(
            catalog_df, "status", "won", "last_close", "last_observed_at"
        )

    assert get_catalog_as_of(-1) == []
    assert get_catalog_as_of(1) == [("open", None, 0.1, day_to_epoch_seconds(0))]
    assert get_catalog_as_of(8) == [("open", None, 0.3, day_to_epoch_seconds(2))]
    assert get_catalog_as_of(9) == [("resolved", True, 0.3, day_to_epoch_seconds(2))]


def test_price_panel_forward_fills_and_ignores_out_of_order_bar(spark, delayed):
    panel_df = point_in_time.daily_price_panel(
        spark, make_market_sources(spark, delayed)
    )
    expected = [(0.1, 0), (0.1, 1), (0.3, 0), (0.3, 1), (0.3, 2)]
    actual = collect_sorted_rows(panel_df, "day", "close", "age_days")
    assert actual == [
        (january_date(day), *values) for day, values in enumerate(expected)
    ]


def test_as_of_join_matches_trade_to_latest_released_close(spark, delayed):
    trades = [trade(name, day, 0.5) for name, day in zip("abcd", (-1, 1.5, 2, 5))]
    sources = make_sources(spark, trades=trades, **delayed)
    joined_df = point_in_time.trades_with_known_close(spark, sources)
    actual = collect_sorted_rows(joined_df, "trade_id", "known_close")
    assert actual == [("a", None), ("b", 0.1), ("c", 0.3), ("d", 0.3)]


def test_calibration_by_category_and_horizon(spark):
    yes_market = make_binary_market("won", [0.55, 0.8], [day_to_epoch_seconds(1)])
    no_market = make_binary_market("lost", [0.6, 0.4], [day_to_epoch_seconds(1)])
    no_market["prediction_outcomes"].append(
        {"instrument_id": "no", "market_id": "lost", "label": "No"}
    )
    no_market["resolutions"][0]["winning_outcome_instrument_id"] = "no"
    sources = make_market_sources(spark, yes_market, no_market)

    (category_row,) = collect_sorted_rows(
        calibration.calibration_by_category(spark, sources)
    )
    log_loss = -math.log(0.8 * 0.6) / 2
    assert category_row == pytest.approx(
        ("(uncategorized)", 2, 0.5, 0.6, 0.1, log_loss, 0.6)
    )
    assert collect_sorted_rows(calibration.calibration_by_horizon(spark, sources)) == [
        pytest.approx((0, "30-40%", 1, 0, 0.4, 0.16)),
        pytest.approx((0, "70-80%", 1, 1, 0.8, 0.04)),
        pytest.approx((1, "50-60%", 2, 0.5, 0.575, 0.28125)),
    ]


def test_aggregates_trades_into_daily_bars_and_reconciles_candles(spark):
    trades = [
        trade("open", 0, 0.4, size=2),
        trade(
            "high",
            0.25,
            0.7,
            external_trade_id="mark-1",
            received_at=1,
            released_at=day_to_epoch_seconds(3),
        ),
        trade("repeat", 0.25, 0.9, external_trade_id="mark-1", received_at=2),
        trade("cents", 0.5, 50.0, size=9),
        trade("close", 0.75, 0.5, size=3),
        trade("midnight", 1, 0.6),
    ]
    bar_columns = {
        "low": [0.5, None, 0.5],
        "high": [0.6] * 3,
        "observed_at": [
            day_to_epoch_seconds(1),
            day_to_epoch_seconds(1.5),
            day_to_epoch_seconds(2),
        ],
    }
    market = make_binary_market("m", [0.6, None, 0.5], [], **bar_columns)
    sources = make_sources(spark, trades=trades, **market)
    assert collect_sorted_rows(tape.daily_bars_from_trades(spark, sources)) == [
        (
            "m-yes",
            january_date(0),
            0.4,
            0.7,
            0.4,
            0.5,
            5,
            3,
            1,
            day_to_epoch_seconds(3),
        ),
        (
            "m-yes",
            january_date(1),
            0.6,
            0.6,
            0.6,
            0.6,
            0,
            1,
            0,
            day_to_epoch_seconds(2),
        ),
    ]
    assert collect_sorted_rows(tape.candles_against_tape(spark, sources)) == [
        ("m-0000", "m-yes", day_to_epoch_seconds(1), 0.6, 3, 1, 0.5, 0.7, 0.6, 0),
        ("m-0001", "m-yes", day_to_epoch_seconds(1.5), None, 2, 0, 0.5, 0.6, 0.6, None),
    ]


def test_candle_gaps_price_jumps_and_category_dynamics(spark):
    observation_times = [day_to_epoch_seconds(day) for day in (0, 1, 2, 3, 4, 8)]
    market = make_binary_market(
        "m", [0.2, 0.3, 0.25, 0.25, 0.3, 0.9], [], observed_at=observation_times
    )
    sources = make_market_sources(spark, market)
    gaps_df = overview.candle_gaps(spark, sources)
    assert collect_sorted_rows(gaps_df) == [
        ("m-yes", january_date(5), january_date(7), 3, "m")
    ]
    jumps_df = dynamics.price_jump_events(spark, sources)
    assert collect_sorted_rows(jumps_df) == [
        ("m-yes", january_date(1), "m", 0.2, 0.3, 0.1, 0.25, 0.9)
    ]
    # In units of 0.05, the daily price changes are 2, -1, 0 and 1.
    (category_stats,) = collect_sorted_rows(dynamics.category_dynamics(spark, sources))
    stddev = 0.05 * math.sqrt(5 / 3)
    autocorrelation = -2 / math.sqrt(28 / 3)
    assert category_stats[1:] == pytest.approx(
        (1, 4, 0.25, 0.05, stddev, autocorrelation)
    )


def test_outcome_price_sums_flags_only_complete_days_outside_tolerance(spark):
    market = make_binary_market("m", [0.55, 0.3, 0.9], [])
    no_outcome_tables = make_binary_market(
        "no", [0.5, 0.6], [], instrument_id=["m-no"] * 2
    )
    market["prediction_outcomes"].append({"instrument_id": "m-no", "market_id": "m"})
    market["price_bars"] += no_outcome_tables["price_bars"]
    price_sums_df = dynamics.outcome_price_sums(
        spark, make_market_sources(spark, market)
    )
    assert collect_sorted_rows(price_sums_df) == [
        ("m", january_date(1), "binary", 2, 0.9, "m-no")
    ]
