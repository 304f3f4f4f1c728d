"""Tests that file-backed facts are shuffled once, regardless of lookup size. All data is synthetic."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from oddsledger.config import DEFAULT_CONFIG
from oddsledger.operators.placement import TASK_COLUMN
from oddsledger.plans.records import release_records
from oddsledger.sources.tables import Sources
from tests.support import (
    DAY,
    FEBRUARY,
    JANUARY,
    assert_same_rows,
    collect_sorted_rows,
    write_sources,
)


@pytest.fixture(scope="module")
def uneven(spark, tmp_path_factory):
    """Return skewed sources: one instrument has half the rows and one event has 100 duplicates."""
    instrument_ids = [
        *["hot"] * 8,
        "a",
        "b",
        "c",
        "d",
        "e",
        "unlisted",
        "unknown",
        None,
    ]
    facts = [
        {
            "instrument_id": instrument_ids[n % 16],
            "observed_at": JANUARY + n * DAY // 8,
            "received_at": -n,
        }
        | {"trade_id": f"t{n}", "external_trade_id": f"e{n // 2}" if n % 5 else None}
        | {"price_bar_id": f"b{n}", "bar_period": "1 day" if n % 9 else "1 hour"}
        for n in range(500)
    ]
    duplicates = [
        facts[1] | {"trade_id": f"copy{n}", "received_at": None} for n in range(100)
    ]
    null_timestamp_row = facts[2] | {
        "trade_id": "untimed",
        "price_bar_id": "untimed",
        "observed_at": None,
    }
    folder = write_sources(
        tmp_path_factory.mktemp("uneven"),
        prediction_outcomes=[
            {"instrument_id": instrument_id, "market_id": instrument_id}
            for instrument_id in instrument_ids[7:13]
        ],
        provider_instrument_ids=[
            {
                "instrument_id": instrument_id,
                "external_id_kind": "token",
                "external_id_value": instrument_id,
            }
            for instrument_id in ("hot", "a", "unlisted")
        ],
        price_bars=[*facts, null_timestamp_row],
        trades=[*facts, *duplicates, null_timestamp_row],
    )
    return Sources.from_folder(spark, folder)


@pytest.mark.parametrize("table", ["candles_1d", "trades"])
def test_placement_preserves_records_and_balances_partitions(uneven, tiny_tasks, table):
    partitioned_df = release_records(uneven, table, DEFAULT_CONFIG, placed=True)
    assert_same_rows(
        partitioned_df.drop(TASK_COLUMN), release_records(uneven, table, DEFAULT_CONFIG)
    )
    task_counts = collect_sorted_rows(
        partitioned_df.withColumn("ran", spark_partition_id())
        .groupBy(TASK_COLUMN, "ran")
        .count()
    )
    assert all(
        task_id == partition_id and row_count <= 2 * 40
        for task_id, partition_id, row_count in task_counts
    )


def test_completed_month_filter_is_pushed_down_through_placement(uneven, capsys):
    candles_df = release_records(uneven, "candles_1d", DEFAULT_CONFIG, placed=True)
    candles_df.filter(col("observed_at") >= FEBRUARY).explain("formatted")
    assert f"GreaterThanOrEqual(observed_at,{FEBRUARY})" in capsys.readouterr().out


@pytest.mark.parametrize("placed", [False, True])
def test_trades_are_left_joined_to_instrument_lookups(
    spark, settings, tmp_path, placed
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    traded_instrument_ids = ["both", "listed", "named", "neither", None]
    folder = write_sources(
        tmp_path,
        prediction_outcomes=[
            {"instrument_id": instrument_id, "market_id": "m"}
            for instrument_id in ("both", "listed", "listed", None)
        ],
        provider_instrument_ids=[
            {
                "instrument_id": instrument_id,
                "external_id_kind": kind,
                "external_id_value": value,
            }
            for instrument_id in ("both", "named", "idle", None)
            for kind, value in ("b1", "a2", "a3", "a3")
        ],
        trades=[
            {"trade_id": f"{instrument_id}", "instrument_id": instrument_id}
            for instrument_id in traded_instrument_ids
        ],
    )
    sources = Sources.from_folder(spark, folder)
    trades_df = release_records(sources, "trades", DEFAULT_CONFIG, placed=placed)
    assert collect_sorted_rows(
        trades_df, "instrument_id", "market_id", "external_ids"
    ) == [
        ("both", "m", '{"a":"3","b":"1"}'),
        *[("listed", "m", "{}")] * 2,
        ("named", None, '{"a":"3","b":"1"}'),
        ("neither", None, "{}"),
        (None, None, "{}"),
    ]
