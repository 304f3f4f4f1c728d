"""Test momentum and custom strategy backtests on synthetic markets."""

import random

import pandas as pd
import pytest

from oddsledger.operators.backtest import backtest, backtest_universe
from oddsledger.plans import backtests, views
from tests.support import (
    DAY,
    JANUARY,
    assert_matches_equivalent_sql,
    make_binary_market,
    collect_sorted_rows,
    make_market_sources,
    write_sources,
)

RESOLUTION_TIMES = [JANUARY + 100 * DAY]


def random_prices(count: int) -> list[float]:
    rng = random.Random(count)
    return [rng.randrange(300, 700) / 1000 for _ in range(count)]


def make_release_times(delays: list[int]) -> list[int]:
    return [JANUARY + day * DAY + delay for day, delay in enumerate(delays)]


def test_backtest_matches_hand_computed_example(spark):
    market = make_binary_market(
        "m",
        [0.25, 0.25, 0.5, 0.75, 0.25, 0.75, 0.5, 0.9],
        RESOLUTION_TIMES,
        open=[0.25, 0.25, 0.25, 0.5, 0.625, 0.25, 0.5, 0.5],
        released_at=make_release_times([0] * 6 + [DAY, DAY + 1]),
    )
    sources = make_market_sources(spark, market)
    bars_df = sources["price_bars"]
    instruments_df = views.get_yes_instruments(sources)
    universe_df = backtest_universe(
        bars_df, instruments_df, sources["resolutions"], min_bars=1
    )
    assert backtest(bars_df, universe_df, [3]).first().asDict() == {
        "market_id": "m",
        "sma_window": 3,
        "n_days": 7,
        "n_long_days": 3,
        "cumulative_return": -0.375,
        "bnh_return": 1.0,
        "sharpe": -2.69,
    }


def test_constant_price_never_triggers_signal(spark):
    markets = [
        make_binary_market(f"m{step}", [step / 1000] * 15, [])
        for step in range(1, 1000)
    ]
    signals_df = backtests.momentum_signals(spark, make_market_sources(spark, *markets))
    assert collect_sorted_rows(signals_df.groupBy("signal").count()) == [(0, 999 * 15)]


def test_minimum_history_is_checked_before_and_after_dropping_late_bars(spark):
    def make_market(name: str, num_on_time: int, num_late: int) -> dict:
        delays = [0] * num_on_time + [2 * DAY] * num_late
        return make_binary_market(
            name,
            [0.5] * len(delays),
            RESOLUTION_TIMES,
            released_at=make_release_times(delays),
        )

    markets = (
        make_market("short", 29, 0),
        make_market("too late", 15, 15),
        make_market("enough", 16, 14),
    )
    results_df = backtests.momentum_backtest(
        spark, make_market_sources(spark, *markets)
    )
    assert collect_sorted_rows(results_df, "market_id", "n_days", "sharpe") == [
        ("enough", 16, 0.0)
    ]


@pytest.mark.parametrize("resolutions", [29, 30, 31, 80])
def test_duplicate_resolutions_count_each_bar_once_per_resolution(
    spark, tmp_path, resolutions
):
    market = make_binary_market("m", random_prices(35), RESOLUTION_TIMES * resolutions)
    assert_matches_equivalent_sql(
        spark, backtests.backtest_window_sweep, write_sources(tmp_path, **market)
    )


def test_signals_have_no_lookahead_bias(spark):
    def collect_signals(closes: list[float]) -> list[tuple]:
        signals_df = backtests.momentum_signals(
            spark, make_market_sources(spark, make_binary_market("m", closes, []))
        )
        return collect_sorted_rows(
            signals_df, "price_bar_id", "sma", "signal", "position"
        )

    historical_closes = random_prices(30)
    assert collect_signals(historical_closes + [0.01, 0.99])[:30] == collect_signals(
        historical_closes
    )


def test_rejects_sma_window_below_one(spark, empty_folder):
    with pytest.raises(ValueError, match="at least 1"):
        backtests.momentum_signals(spark, empty_folder, sma_window=0)


def test_custom_strategy_receives_all_bars_in_release_order(spark):
    release_times = [*make_release_times([0, 3 * DAY - 1, 0, 0, 0]), None]
    binary_market = make_binary_market(
        "m", [0.1, 0.2, 0.3, 55.0, 0.5, 0.6], [JANUARY], released_at=release_times
    )
    bar = binary_market["price_bars"][0]
    outcome = {"market_id": "m", "label": "No"}
    binary_market["prediction_outcomes"] += [outcome | {"instrument_id": "m-no"}]
    binary_market["price_bars"] += [
        bar | {"price_bar_id": "same day", "close": 0.15},
        bar | {"price_bar_id": "no", "instrument_id": "m-no", "close": 0.9},
    ]
    multi_outcome_market = make_binary_market("race", [0.7], [])
    multi_outcome_market["prediction_markets"][0]["market_kind"] = "multi_outcome"
    multi_outcome_market["prediction_outcomes"][0]["label"] = "Red"

    def record_closes(batches) -> dict:
        return {
            "seen": [
                f"{bar.label} {bar.close}" for bar in pd.concat(batches).itertuples()
            ]
        }

    backtest_args = (
        spark,
        make_market_sources(spark, binary_market, multi_outcome_market),
        record_closes,
        "seen array<string>",
    )
    yes_closes = [f"Yes {close}" for close in (0.1, 0.15, 0.3, 55.0, 0.2, 0.5, 0.6)]
    unfiltered_df = backtests.backtest_custom_strategy(*backtest_args)
    assert collect_sorted_rows(unfiltered_df) == [
        ("m", ["No 0.9", *yes_closes]),
        ("race", ["Red 0.7"]),
    ]
    filtered_df = backtests.backtest_custom_strategy(
        *backtest_args, where="label = 'Yes' AND NOT settled"
    )
    assert collect_sorted_rows(filtered_df) == [("m", yes_closes[:2])]


def test_buy_the_dip_enters_at_close_after_dip():
    closes = [0.5] * 10 + [0.4, 0.48, 0.58]
    time_columns = dict.fromkeys(
        ["observed_at", "released_at"], make_release_times([0] * len(closes))
    )
    constant_columns = {"instrument_id": "i", "bar_period": "1 day", "settled": False}
    bars_pdf = pd.DataFrame({"close": closes} | time_columns | constant_columns)
    assert backtests.buy_the_dip([bars_pdf[:11], bars_pdf[11:]]) == {
        "n_days": 13,
        "n_long_days": 1,
        "profit_per_share": 0.1,
        "max_drawdown": 0.0,
    }


def make_single_trade_market(
    name: str, trade_return: float, resolution_released_at: int = RESOLUTION_TIMES[0]
) -> dict:
    """Build a market whose close rises once, triggering a single trade.

    An SMA window of 2 is long on bar 11, and a window of 3 on bars 11 and 12.
    The open-to-open return is ``trade_return`` over bar 11 and -10% over bar 12.
    """
    opens = [0.5] * 12 + [0.5 * (1 + trade_return)] + [0.45 * (1 + trade_return)] * 17
    market = make_binary_market(
        name, [0.5] * 10 + [0.55] * 20, RESOLUTION_TIMES, open=opens
    )
    market["resolutions"][0]["released_at"] = resolution_released_at
    return market


def test_summary_aggregates_three_single_trade_markets(spark):
    markets = (
        make_single_trade_market("a", -0.1),
        make_single_trade_market("b", 0.2),
        make_single_trade_market("c", 0.5),
    )
    (summary,) = collect_sorted_rows(
        backtests.backtest_summary(spark, make_market_sources(spark, *markets), 2)
    )
    # One non-zero return out of 29 gives a Sharpe ratio of sqrt(252 / 29); buy-and-hold returns 10%.
    assert summary == pytest.approx(
        (3, 2.95 / 3, 0.2, 0.3, -0.1, 0.05, 0.2, 0.35, 0.5, 2 / 3)
    )


def test_portfolio_curve_averages_daily_returns_and_tracks_drawdown(spark):
    sources = make_market_sources(
        spark, make_single_trade_market("a", 0.1), make_single_trade_market("b", 0.3)
    )
    equity_curve = (
        backtests.backtest_portfolio_curve(spark, sources, 3).orderBy("day").collect()
    )
    assert len(equity_curve) == 29 and equity_curve[10][1:] == (2, 0, 0, 1, 1, 0)
    assert equity_curve[11][1:] == pytest.approx((2, 2, 0.2, 1.2, 1.2, 0))
    assert equity_curve[12][1:] == pytest.approx((2, 2, -0.1, 1.08, 1.2, 0.1))


def test_walk_forward_selects_window_from_earlier_quarters(spark):
    markets = make_single_trade_market("spring", 0.2), make_single_trade_market(
        "summer", -0.1, JANUARY + 200 * DAY
    )
    quarterly_df = backtests.backtest_walk_forward(
        spark, make_market_sources(spark, *markets), [2, 3]
    )
    assert collect_sorted_rows(quarterly_df) == [("2024-Q3", 2, 1, 0.2, 1, -0.1)]


def test_position_exits_at_last_close_before_resolution(spark):
    resolved_at = JANUARY + 3 * DAY + 5
    opens = [0.2, 0.2, 0.4, 0.5, 0.9]
    market = make_binary_market(
        "m", [0.2, 0.4, 0.5, 0.6, 0.9], [resolved_at], open=opens
    )
    result_df = backtests.backtest_to_resolution(
        spark, make_market_sources(spark, market), 2
    )
    assert collect_sorted_rows(result_df) == [("m", resolved_at, 4, 2, 1, 0.5)]
