"""Tests that every monthly partition written can be discovered, listed in a manifest and counted."""

import hashlib
import json

import pytest
from pyspark.sql.functions import array, col

from oddsledger.functions import dates
from oddsledger.plans import convert, export, manifests
from oddsledger.session import create_metadata_df
from oddsledger.sources import layout
from oddsledger.sources.file_tree import data_files
from oddsledger.sources.monthly import read_table
from tests.support import JANUARY, make_sources, collect_sorted_rows

# Periods in chronological order, each mapped to an epoch timestamp within that month.
MONTHS = {
    "-52030-04": -JANUARY * 1000,
    "-0001-12": -62167219201,
    "0000-01": -62167219200,
    "2024-01": JANUARY,
    "9999-12": 253402300799,
    "+10000-01": 253402300800,
    "+55969-09": JANUARY * 1000,
}
INVALID_PARTITION_PATHS = [
    "2024/1",
    "20240/01",
    "+2024/01",
    "tmp/01",
    "2024/01x",
    "year=/month=01",
    "२०२४/01",
]


def make_extreme_timestamp_sources(spark):
    rows = [
        {"trade_id": period, "observed_at": timestamp}
        for period, timestamp in MONTHS.items()
    ]
    return make_sources(spark, trades=rows)


def test_extreme_timestamps_map_to_sortable_periods_that_contain_them(spark):
    timestamps_df = create_metadata_df(
        spark, MONTHS.items(), "period string, time bigint"
    )
    time_col, periods = col("time"), list(MONTHS)
    in_period_flags = array(
        *[dates.within_months(time_col, [period]) for period in periods]
    )
    result_df = timestamps_df.select(
        "period", dates.month_of_epoch(time_col), in_period_flags
    )
    for period, actual_period, flags in result_df.collect():
        assert actual_period == period and flags == [
            candidate == period for candidate in periods
        ]
    assert all(map(dates.is_period, periods))
    assert sorted(sorted(periods), key=dates.year_and_month) == periods


def test_python_and_spark_parse_partition_paths_consistently(spark):
    period_by_folder = {
        layout.month_folder_path(period, plain): period
        for period in MONTHS
        for plain in (True, False)
    }
    assert {
        folder: layout.period_of_folder(folder) for folder in period_by_folder
    } == period_by_folder
    assert not any(map(layout.period_of_folder, INVALID_PARTITION_PATHS))
    paths = [
        f"venue/trades/{folder}/a.parquet"
        for folder in [*period_by_folder, *INVALID_PARTITION_PATHS, "2024/01/deeper"]
    ]
    files_df = data_files(
        create_metadata_df(spark, zip([*paths, "a.parquet"]), "path string")
    )
    assert dict(collect_sorted_rows(files_df, "path", "period")) == dict(
        zip(paths, period_by_folder.values())
    )


def test_extreme_years_round_trip_through_export_resume_and_conversion(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    output_dir = str(tmp_path / "out")
    for action in ("written", "skipped"):
        report = export.export_tables(
            spark, make_extreme_timestamp_sources(spark), raw_dir, "trades", resume=True
        )
        assert report.select("period", "action").collect() == [
            (period, action) for period in MONTHS
        ]
    convert.convert_tables(spark, raw_dir, output_dir, "trades")
    assert (
        dict(
            collect_sorted_rows(
                read_table(spark, output_dir, "trades"), "period", "observed_at"
            )
        )
        == MONTHS
    )
