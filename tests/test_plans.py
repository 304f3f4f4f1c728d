"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql.functions import col, lit

from oddsledger.config import DEFAULT_CONFIG, DEFAULT_TIMESTAMP
from oddsledger.functions.dates import outside_months
from oddsledger.functions.json_text import encode_json
from oddsledger.operators.normalize import build_license_struct
from oddsledger.plans import (
    backtests,
    calibration,
    dynamics,
    overview,
    point_in_time,
    tape,
)
from oddsledger.plans.records import release_records
from oddsledger.sources.monthly import order_for_publish
from oddsledger.sources.tables import Sources, as_sources
from tests.support import FEBRUARY


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_filters_are_pushed_down_and_columns_are_pruned(spark, typical_folder, plan_of):
    plan = plan_of(point_in_time.facts_known_at(spark, typical_folder), "formatted")
    assert plan.count(f"LessThanOrEqual(released_at,{DEFAULT_TIMESTAMP})") == 3
    assert "EqualTo(bar_period,1 day)" in plan and "currency" not in plan


@pytest.mark.parametrize(
    "job",
    [
        calibration.calibration_curve,
        calibration.calibration_by_horizon,
        backtests.backtest_window_sweep,
        dynamics.category_dynamics,
        overview.monthly_coverage,
        point_in_time.trades_with_known_close,
    ],
)
def test_analyses_scan_bars_once_without_python_udfs_or_cross_joins(
    spark, typical_folder, plan_of, job
):
    plan = plan_of(job(spark, typical_folder), "formatted")
    assert len(re.findall(r"ReadSchema: .*bar_period", plan)) == 1
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


def test_trades_are_partially_deduplicated_before_shuffle(
    spark, typical_folder, plan_of
):
    plan = plan_of(tape.daily_bars_from_trades(spark, typical_folder))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_no_broadcast_when_auto_broadcast_is_disabled(
    spark, typical_folder, plan_of, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    trades_df = release_records(
        as_sources(spark, typical_folder), "trades", DEFAULT_CONFIG
    )
    for df in (trades_df, calibration.calibration_curve(spark, typical_folder)):
        assert "Broadcast" not in plan_of(df)


def test_skew_join_splits_hot_instrument_partition(
    spark, odd_folder, plan_of, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    sources = as_sources(spark, odd_folder)
    outcomes_df = sources["prediction_outcomes"]
    bars_df = sources["price_bars"]
    hot_key_df = bars_df.withColumn(
        "instrument_id", lit(outcomes_df.first().instrument_id)
    )
    frames = {
        "prediction_outcomes": outcomes_df,
        "price_bars": bars_df.union(hot_key_df).repartition(8),
    }
    jumps_df = dynamics.price_jump_events(spark, Sources.from_frames(spark, frames))
    jumps_df.collect()
    assert "skew=true" in plan_of(jumps_df)


def test_license_column_is_added_after_shuffle(spark, typical_folder, plan_of):
    candles_df = release_records(
        as_sources(spark, typical_folder), "candles_1d", DEFAULT_CONFIG
    )
    constants = {"license": encode_json(build_license_struct(DEFAULT_CONFIG))}
    ordered_df = order_for_publish(candles_df, ["observed_at"], constants)
    after_shuffle, _, before_shuffle = plan_of(ordered_df).partition("Exchange")
    assert "usage_rights" in after_shuffle and "usage_rights" not in before_shuffle


def test_resume_filters_completed_months_before_shuffle(spark, typical_folder, plan_of):
    sources = as_sources(spark, typical_folder)
    is_pending = outside_months(col("observed_at"), ["2024-01"])
    candles_df = release_records(sources, "candles_1d", DEFAULT_CONFIG).where(
        is_pending
    )
    assert f"GreaterThanOrEqual(observed_at,{FEBRUARY})" in plan_of(
        candles_df, "formatted"
    )
    trades_df = release_records(sources, "trades", DEFAULT_CONFIG).where(
        "period <> '2024-01'"
    )
    assert "2024-01" in plan_of(trades_df).rpartition("WindowGroupLimit")[2]


def test_previous_and_future_close_windows_share_one_sort(
    spark, typical_folder, plan_of
):
    window_plan = plan_of(dynamics.price_jump_events(spark, typical_folder)).partition(
        "Aggregate"
    )[0]
    assert window_plan.count("Sort [") == 1


def test_candle_gaps_aggregates_per_instrument_before_join(
    spark, typical_folder, plan_of
):
    plan = plan_of(overview.candle_gaps(spark, typical_folder))
    assert "Window" not in plan and plan.index("Join") < plan.index(
        "partial_collect_set"
    )
