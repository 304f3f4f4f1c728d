"""Tests that every job with equivalent SQL matches DuckDB on typical, edge-case and empty tables."""

import pytest

from oddsledger.plans import (
    backtests,
    examples,
    export,
    overview,
    point_in_time,
    publish,
    relations,
    tape,
)
from oddsledger.plans.equivalents import load_equivalent_sql
from oddsledger.plans.reports import REPORTS
from tests.support import assert_matches_equivalent_sql

FILE_JOBS = [
    export.scan_source_table,
    export.export_markets,
    export.export_outcomes,
    export.export_candles,
    export.export_resolutions,
    export.export_trades,
    examples.export_credential_guard,
    publish.publish_trades,
    examples.publish_next_release,
    examples.reproduce_dataset,
]
# Reports that require a cutoff run through their preconfigured version in `examples`.
CONFIGURED_REPORTS = [getattr(examples, name, job) for name, job in REPORTS.items()]
JOBS_WITH_SQL = [
    job for job in CONFIGURED_REPORTS if load_equivalent_sql(job)
] + FILE_JOBS
JOBS_WITHOUT_SQL = [job for job in REPORTS.values() if not load_equivalent_sql(job)]
JOBS_THAT_SPLIT_GROUPS = [
    backtests.momentum_signals,
    backtests.backtest_window_sweep,
    backtests.backtest_to_resolution,
    overview.resolution_timing,
    point_in_time.trades_with_known_close,
    relations.linked_market_groups,
    tape.marks_from_polls,
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, job, all_folders):
    assert_matches_equivalent_sql(spark, job, *all_folders)


@pytest.mark.parametrize("job", JOBS_THAT_SPLIT_GROUPS)
def test_splitting_skewed_groups_preserves_results(spark, job, odd_folder, tiny_tasks):
    assert_matches_equivalent_sql(spark, job, odd_folder)


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_sql_handles_edge_case_and_empty_tables(
    spark, job, odd_folder, empty_folder
):
    edge_case_df = job(spark, odd_folder)
    empty_df = job(spark, empty_folder)
    assert edge_case_df.dtypes == empty_df.dtypes
    assert edge_case_df.collect() and not empty_df.collect()


@pytest.mark.parametrize(
    "name", ["top_markets", "calibration_curve", "monthly_coverage"]
)
def test_small_reports_are_sorted_by_first_column(spark, name, typical_folder):
    first_column = [row[0] for row in REPORTS[name](spark, typical_folder).collect()]
    assert len(first_column) > 1 and first_column == sorted(first_column)
