"""Tests that approximate jobs stay within their stated error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from oddsledger.operators.relational import deterministic_sample
from oddsledger.plans import overview, source_audits
from oddsledger.plans.equivalents import load_shared_sql
from tests.support import data_folder, collect_sorted_rows, run_sql


@pytest.fixture(params=["odd", "larger"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd" else data_folder("sf0.01")


def test_coverage_is_estimated_from_stored_monthly_sketches(spark, folder, tmp_path):
    candles = run_sql(load_shared_sql("source_candles"), folder).to_pandas()
    estimates = overview.approx_coverage(
        spark, folder, str(tmp_path / "sketches")
    ).collect()
    months = set(candles["period"])
    assert {row.period for row in estimates} == months | {
        month[:4] for month in months
    } | {"all"}
    assert spark.read.parquet(str(tmp_path / "sketches")).count() == len(months)
    for row in estimates:
        period_candles = candles[
            candles["period"].str.startswith(row.period.replace("all", ""))
        ]
        exact_counts = (
            period_candles["market_id"].nunique(),
            period_candles["instrument_id"].nunique(),
        )
        assert row.bar_count == len(period_candles)
        assert (row.approx_markets, row.approx_instruments) == pytest.approx(
            exact_counts, rel=0.03
        )


def test_latency_quantiles_are_observed_values_within_rank_error(spark, folder):
    facts = (
        run_sql(load_shared_sql("source_facts"), folder)
        .to_pandas()
        .dropna(subset="released_at")
    )
    groups = (facts["released_at"] - facts["event_at"]).groupby(
        [facts.table_name, facts.period]
    )
    estimates = source_audits.approx_release_latency(spark, folder).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        latencies = groups.get_group((row.table_name, row.period))
        assert (row.row_count, row.max_seconds) == (len(latencies), latencies.max())
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_seconds"]
            assert (latencies == estimate).any()
            assert (latencies <= estimate).mean() >= percentile / 100 - 0.002
            assert (latencies < estimate).mean() <= percentile / 100 + 0.002


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(50_000).select(col("id").cast("string").alias("key"))
    sample = collect_sorted_rows(deterministic_sample(df, "key", 2000, seed=0))
    assert sample == collect_sorted_rows(
        deterministic_sample(df.repartition(7), "key", 2000, seed=0)
    )
    assert len(set(sample)) == 2000 and {size for _, size in sample} == {50_000}
    decile_shares = np.bincount([int(key) // 5000 for key, _ in sample]) / 2000
    assert decile_shares == pytest.approx([0.1] * 10, abs=0.03)


def test_sample_includes_all_rows_of_table_smaller_than_sample_size(spark, odd_folder):
    sample_df = source_audits.sample_for_audit(spark, odd_folder, size=100).distinct()
    counts = sample_df.groupBy("table_name", "table_rows").count().collect()
    assert len(counts) == 5 and all(
        sampled_rows == min(table_rows, 100) for _, table_rows, sampled_rows in counts
    )
