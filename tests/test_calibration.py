"""Tests for selecting the candle that supplies a resolved market's last price."""

from oddsledger.plans import calibration
from tests.support import (
    DAY,
    JANUARY,
    make_binary_market,
    collect_sorted_rows,
    make_market_sources,
)


def collect_last_prices(spark, market: dict, **options) -> list[tuple]:
    points = calibration.calibration_points(
        spark, make_market_sources(spark, market), **options
    )
    return collect_sorted_rows(points, "resolution_id", "last_price")


def test_bar_released_after_resolution_is_used_unless_gated_on_released_at(spark):
    release_times = [JANUARY, JANUARY + 2 * DAY]
    market = make_binary_market(
        "m", [0.5, 0.75], [JANUARY + DAY], released_at=release_times
    )
    assert collect_last_prices(spark, market) == [("m-r0", 0.75)]
    assert collect_last_prices(spark, market, gate="released_at") == [("m-r0", 0.5)]
    lookahead_df = calibration.calibration_lookahead(
        spark, make_market_sources(spark, market)
    )
    assert collect_sorted_rows(lookahead_df) == [
        ("(uncategorized)", 1, 1, 0.0625, 0.25)
    ]


def test_multiple_resolutions_use_last_bar_before_latest_resolution(spark):
    market = make_binary_market(
        "m", [0.3, 0.6, 0.9], [JANUARY + 10, JANUARY + DAY + 10]
    )
    assert collect_last_prices(spark, market) == [("m-r0", 0.6), ("m-r1", 0.6)]


def test_extreme_or_null_last_close_does_not_fall_back_to_earlier_bar(spark):
    for last_close in (0.995, None):
        assert (
            collect_last_prices(
                spark, make_binary_market("m", [0.6, last_close], [JANUARY + DAY])
            )
            == []
        )
