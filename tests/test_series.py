"""Tests that ordered computations give the same results whether or not a skewed key is split."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lag, lead

from oddsledger.operators import series

GROUP_SIZES = {"hot": 300, "warm": 41, "cold": 5, "single": 1}


@pytest.fixture(scope="module")
def values():
    rng = random.Random(2)
    return {
        key: [rng.randrange(1000) for _ in range(size)]
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def table(spark, values, tiny_tasks):
    rows = [
        (key, step, value) for key in values for step, value in enumerate(values[key])
    ]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "key string, step int, value bigint")


def collect_ordered_by_key(df, column: str) -> dict[str, list]:
    rows = df.orderBy("step").collect()
    return {key: [row[column] for row in rows if row.key == key] for key in GROUP_SIZES}


def test_running_sum_carries_across_slices(table, values):
    totals = series.with_running_aggregate(
        table, ["key"], ["step"], "value", series.RUNNING_SUM
    )
    assert collect_ordered_by_key(totals, "value") == {
        key: list(accumulate(values[key])) for key in values
    }


def test_running_max_can_exclude_current_row(table, values):
    maxima = series.with_running_aggregate(
        table, ["key"], ["step"], "value", series.RUNNING_MAX, inclusive=False
    )
    expected = {key: [None, *accumulate(values[key][:-1], max)] for key in values}
    assert collect_ordered_by_key(maxima, "value") == expected


def test_bounded_window_spans_block_boundaries_and_limits_block_size(table, values):
    def add_window_columns(df, window):
        block_frame = window.rowsBetween(-1000, 1000)
        lag_and_lead = array(lag("value", 3).over(window), lead("value").over(window))
        return df.withColumns(
            {"near": lag_and_lead, "block_rows": count("*").over(block_frame)}
        )

    result = series.apply_bounded_window(
        table, ["key"], ["step"], add_window_columns, before=3, after=1
    )
    expected = {
        key: [
            list(pair)
            for pair in zip([None] * 3 + group_values, [*group_values[1:], None])
        ]
        for key, group_values in values.items()
    }
    assert collect_ordered_by_key(result, "near") == expected
    assert result.agg(F.max("block_rows")).first()[0] <= 40 + 3 + 1


def test_quantiles_are_interpolated_like_numpy(table, values):
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    rows = series.exact_quantiles(table, ["key"], "value", probabilities).collect()
    assert len(rows) == len(GROUP_SIZES)
    for key, *quantiles in rows:
        assert quantiles == pytest.approx(
            np.quantile(values[key], list(probabilities.values()))
        )


@pytest.mark.parametrize("arrow_rows", [7, 10_000])
def test_summarize_series_processes_all_rows_in_bounded_batches(
    table, values, settings, arrow_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": arrow_rows})

    def summarize(batches):
        batch_values = [batch["value"].tolist() for batch in batches]
        all_values = sum(batch_values, [])
        return (
            None
            if len(all_values) == 1
            else {"values": all_values, "largest": max(map(len, batch_values))}
        )

    schema = "values array<bigint>, largest int"
    rows = series.summarize_series(table, "key", ["step"], summarize, schema).collect()
    assert {row.key: row.values for row in rows} == {
        k: v for k, v in values.items() if len(v) > 1
    }
    assert max(row.largest for row in rows) == min(arrow_rows, 40)
