"""Tests for column expressions, covering edge cases that naive implementations get wrong."""

import math
import random
import sys

import pytest
from pyspark.sql.functions import col, lit

from oddsledger.functions import dates, json_text, labels, numbers
from tests.support import FEBRUARY, parse_strict_json


def assert_column_function(spark, function, data_type: str, cases: dict) -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    assert dict(input_df.select("value", function(col("value"))).collect()) == cases


def test_month_of_epoch_uses_utc(spark):
    cases = {
        FEBRUARY - 1: "2024-01",
        FEBRUARY: "2024-02",
        -1: "1969-12",
        None: "1970-01",
    }
    assert_column_function(spark, dates.month_of_epoch, "bigint", cases)


def test_outside_months_handles_month_boundaries(spark):
    completed_months = ["2023-12", "2024-01", "2024-03"]
    march = FEBRUARY + 29 * dates.SECONDS_PER_DAY
    cases = {
        FEBRUARY - 1: False,
        FEBRUARY: True,
        march - 1: True,
        march: False,
        None: True,
    }
    assert_column_function(
        spark, lambda ts: dates.outside_months(ts, completed_months), "bigint", cases
    )


def test_month_of_iso_applies_utc_offset(spark):
    cases = {
        "2024-02-01T06:00:00+07:00": "2024-01",
        "2024-01-31T23:00:00.123456-02:00": "2024-02",
        "2024-02-01T00:00:00": "2024-02",
        "2024-02-01 00:30+0100": "2024-01",
        "2024-02-01": "2024-02",
    }
    invalid = ["2024-02-30T00:00:00Z", "2024", "12:00", "now", "unknown", "", None]
    assert_column_function(
        spark, dates.month_of_iso, "string", cases | dict.fromkeys(invalid, "1970-01")
    )


def test_epoch_to_iso_formats_epoch_seconds(spark):
    cases = {
        FEBRUARY - 1: "2024-01-31T23:59:59.000Z",
        -1: "1969-12-31T23:59:59.000Z",
        None: None,
    }
    assert_column_function(spark, dates.epoch_to_iso, "bigint", cases)


def test_parse_numeric_returns_null_for_invalid_input(spark):
    invalid = dict.fromkeys(
        ["0.5x", "1d", "0x1p0", "NaN", "Infinity", "1e999", "", None]
    )
    assert_column_function(
        spark,
        numbers.parse_numeric,
        "string",
        {" 0.5 ": 0.5, "5e-1": 0.5, ".5": 0.5} | invalid,
    )
    integer_cases = {
        "9007199254740993": 2**53 + 1,
        "1.0": 1,
        "1e3": 1000,
        "1.5": None,
        "1e30": None,
    }
    assert_column_function(
        spark,
        lambda text: numbers.parse_numeric(text, "bigint"),
        "string",
        integer_cases,
    )


def test_bins_are_right_closed_and_buckets_are_left_closed(spark):
    bin_cases = {
        0.0: "0-10%",
        0.1: "0-10%",
        0.3: "20-30%",
        0.51: "50-60%",
        1.01: None,
        -0.1: None,
    }
    assert_column_function(spark, numbers.probability_bin, "double", bin_cases)
    assert_column_function(
        spark, numbers.floor_bucket, "double", {0.1: 0.1, 0.3: 0.3, 0.7: 0.7, 0.59: 0.5}
    )


@pytest.mark.parametrize(("half_even", "expected"), [(False, 0.13), (True, 0.12)])
def test_round_scaled_rounds_ties_away_from_zero_or_to_even(spark, half_even, expected):
    cases = {0.125: expected, -0.125: -expected, None: None}
    assert_column_function(
        spark, lambda value: numbers.round_scaled(value, 2, half_even), "double", cases
    )


def test_return_from_zero_price_is_clipped_to_limit(spark):
    cases = {0.0: None, 0.3: 0.5, -0.3: -0.5, None: None}
    assert_column_function(
        spark, lambda end: numbers.clipped_return(lit(0.0), end, 0.5), "double", cases
    )


def test_is_side_matches_substring_unless_whole_label_is_set(spark):
    assert_column_function(
        spark,
        labels.is_side,
        "string",
        {"YES": True, "Hayes": True, "No": False, None: None},
    )
    whole_label_cases = {"YES ": True, "Hayes": False, "yes\n": False}
    assert_column_function(
        spark,
        lambda label: labels.is_side(label, whole_label=True),
        "string",
        whole_label_cases,
    )


def test_strict_json_matches_python_parser_on_malformed_input(spark):
    # Fuzz the parsers by applying random mutations to synthetic JSON.
    valid_json = '{"a": [1, -2.5e3, true, null], "b": {"c": "x\\"y\\u00e9"}, "d": ""}'
    rng = random.Random(1)
    texts = {
        "",
        " ",
        "null",
        "1",
        '"a"',
        "{}",
        "[]",
        "{'a': 1}",
        "{} {}",
        "{},{}",
        "NaN",
        "[1,]",
    }
    texts |= {
        '{"a": 01}',
        '{"a": NaN}',
        '{}],"seal":1}',
        '{"a":1,"a":2}',
        "﻿{}",
        "/**/{}",
    }
    for _ in range(1500):
        start = rng.randrange(len(valid_json) + 1)
        insertion = rng.choice(["", *"{}[],:\"'\\ x0\t"])
        texts.add(
            valid_json[:start]
            + insertion
            + valid_json[start + rng.choice([0, 1, 1, 99]) :]
        )
    texts |= {
        '{"a":1}],"z":[',
        '1],"items":[{"a":2}',
        '{"a":"x"}],"z":[1',
        '{},{"a":"0"}]',
        "1,2]",
    }
    fragments = [
        "]",
        "}",
        "[",
        "{",
        ",",
        ":",
        '"items"',
        '"a"',
        '"z":[',
        "],",
        "{}",
        "1",
        '"',
        valid_json,
    ]
    texts |= {"".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(3000)}

    def is_valid(text: str) -> bool:
        try:
            parse_strict_json(text)
        except ValueError:
            return False
        return True

    assert_column_function(
        spark,
        json_text.is_strict_json,
        "string",
        {text: is_valid(text) for text in texts},
    )
    object_cases = {
        text: is_valid(text) and isinstance(parse_strict_json(text), dict)
        for text in texts
    }
    assert_column_function(
        spark,
        lambda text: json_text.parse_object(text, ["a"]).isNotNull(),
        "string",
        object_cases,
    )
    list_cases = {
        text: is_valid(text) and isinstance(parse_strict_json(text), list)
        for text in texts
    }
    assert_column_function(
        spark, lambda text: json_text.parse_list(text).isNotNull(), "string", list_cases
    )


@pytest.mark.parametrize(
    "encode, kind, extremes",
    [
        (numbers.sortable_integer, "bigint", [0, 1, 255, 256, 2**63 - 1]),
        (
            numbers.sortable_double,
            "double",
            [0.0, 5e-324, 0.1, 0.3, 0.1 + 0.2, sys.float_info.max],
        ),
    ],
)
def test_sortable_encoding_preserves_numeric_order(spark, encode, kind, extremes):
    if kind == "double":
        powers = [2.0**exponent for exponent in range(-1070, 1024, 7)]
        extremes = extremes + [
            math.nextafter(x, target) for x in powers for target in (0, x, math.inf)
        ]
    values = [*sorted({*extremes, *(-value for value in extremes)}), None]
    input_df = spark.createDataFrame([(value,) for value in values], f"value {kind}")
    encoded = [text for (text,) in input_df.select(encode(col("value"))).collect()]
    assert encoded == sorted(set(encoded))
