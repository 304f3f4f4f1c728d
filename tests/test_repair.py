"""Tests for Python literal parsing and row count reconciliation in repairs, on synthetic data."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from oddsledger.plans import publish, repair
from oddsledger.session import create_metadata_df
from tests.support import JANUARY, make_parquet_bytes, collect_sorted_rows

JSON_SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats(-1e300, 1e300) | st.text()
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children) | st.dictionaries(st.text(), children),
)


@given(st.lists(JSON_VALUES, max_size=3))
def test_python_repr_converts_to_equivalent_json(value):
    assert json.loads(repair.python_literal_as_json(repr(value))) == value


@pytest.mark.parametrize(
    "text",
    [
        *[
            "['a' 'b']",
            "[1] # x",
            "[0x10]",
            "{1:'a','1':'b'}",
            "{'a': 1, 'a': 2}",
            "[1,]",
        ],
        *[
            "[b'a']",
            "['''a''']",
            "[1_0]",
            "[+1]",
            "[- 1]",
            "[01]",
            "[nan]",
            "[1e+999]",
            "{'a'}",
        ],
        *[
            "{'a': true}",
            r"['\q']",
            r"['\U00110000']",
            "'a'",
            "None",
            "",
            "(1, 2)",
            "[" * 100_000,
        ],
    ],
    ids=lambda text: text[:20],
)
def test_invalid_dict_or_list_repr_converts_to_null(text):
    assert repair.python_literal_as_json(text) is None


@pytest.fixture
def tree(spark):
    candles = [{"observed_at": JANUARY}, {"observed_at": JANUARY * 1000}]
    trades = [{"trade_id": trade_id, "observed_at": JANUARY} for trade_id in "aab"]
    files = [
        (f"venue/{table}/2024/01/a.parquet", make_parquet_bytes(table, rows))
        for table, rows in {"candles_1d": candles, "trades": trades}.items()
    ]
    return create_metadata_df(spark, files, "path string, content binary")


def test_millisecond_timestamp_row_is_moved_to_new_partition_with_manifest(
    spark, tree, tmp_path
):
    report = repair.repair_release(spark, tree, str(tmp_path)).drop(
        "venue", "repaired_values"
    )
    assert collect_sorted_rows(report) == [
        ("candles_1d", "+55969-09", 0, 0, 1, 0, 1),
        ("candles_1d", "2024-01", 2, 1, 0, 0, 1),
        ("trades", "2024-01", 3, 0, 0, 1, 2),
    ]
    assert (tmp_path / "venue/candles_1d/year=+55969/month=09/_manifest.json").exists()
    assert (
        json.loads((tmp_path / "venue" / publish.RELEASE_FILE).read_text())[
            "total_rows"
        ]
        == 4
    )


def test_row_count_mismatch_fails_before_release_id_is_assigned(
    spark, tree, tmp_path, monkeypatch
):
    original_dedupe = repair.dedupe_trades
    monkeypatch.setattr(
        repair,
        "dedupe_trades",
        lambda df, **kwargs: original_dedupe(df, **kwargs).filter("trade_id = 'a'"),
    )
    with pytest.raises(OSError, match="trades 2024-01 has lost or gained rows"):
        repair.repair_release(spark, tree, str(tmp_path))
    assert publish.release_id(spark, str(tmp_path / "venue")) is None
