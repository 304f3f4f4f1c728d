"""Tests for reading source tables from folders, catalogs and databases."""

import math
import uuid

import pytest
from pyspark.sql import DataFrameReader

from oddsledger.operators.relational import union_all
from oddsledger.plans.export import scan_source_table
from oddsledger.sources.tables import Sources, build_key_range_predicates
from tests.support import assert_same_rows, write_sources


@pytest.mark.parametrize("readers", [1, 2, 7])
def test_each_row_matches_exactly_one_key_range_predicate(spark, readers):
    keys = [str(uuid.UUID(int=i * 2**122)) for i in range(64)] + [None, "", "Z", "zz"]
    df = spark.createDataFrame([(key,) for key in keys], "id string")
    predicates = build_key_range_predicates("id", readers)
    assert len(predicates) == readers
    assert all(
        list(row).count(True) == 1 for row in df.selectExpr(*predicates).collect()
    )


def test_jdbc_read_is_partitioned_by_key_range(spark, odd_folder, monkeypatch):
    def fake_jdbc(_reader, _url, table, predicates, properties):
        assert properties == {"user": "reader"} and len(predicates) == 3
        return union_all(
            map(spark.read.parquet(f"{odd_folder}/{table}.parquet").where, predicates)
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    jdbc_sources = Sources.from_database(
        spark, "jdbc:example", {"user": "reader"}, readers=3
    )
    assert_same_rows(
        scan_source_table(spark, jdbc_sources), scan_source_table(spark, odd_folder)
    )


def test_catalog_tables_are_cast_to_their_declared_types(spark):
    spark.sql(
        """SELECT 7 AS instrument_id, 'm' AS market_id, NULL AS label,
        '1.5x' AS payoff_on_resolve, '2' AS sort_order, 'unused' AS extra"""
    ).createOrReplaceGlobalTempView("prediction_outcomes")
    outcomes = Sources.from_catalog(spark, "global_temp")["prediction_outcomes"]
    assert outcomes.collect() == [("7", "m", None, None, 2)]


def test_unknown_table_column_or_path_raises(spark, odd_folder, tmp_path):
    with pytest.raises(ValueError, match="unknown source table"):
        scan_source_table(spark, odd_folder, table="quotes")
    with pytest.raises(ValueError, match="no column bid"):
        scan_source_table(spark, odd_folder, columns=["close", "bid"])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        scan_source_table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Sources.from_release(spark, str(tmp_path / "missing"))


def test_price_filter_is_pushed_down_and_nan_still_reads_as_null(
    spark, tmp_path, capsys
):
    closes = [0.5, 0.95, math.nan, math.inf]
    folder = write_sources(tmp_path, price_bars=[{"close": close} for close in closes])
    cases = {
        "close > 0.9": [0.95],
        "close IS NULL": [None] * 2,
        "nvl(close, 0) < 0.5": [None] * 2,
    }
    for predicate, expected in cases.items():
        df = Sources.from_folder(spark, folder).scan("price_bars", ["close"], predicate)
        assert [row.close for row in df.collect()] == expected
        df.explain("formatted")
    assert "GreaterThan(close,0.9)" in capsys.readouterr().out
