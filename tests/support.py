"""Test helpers for comparing results with DuckDB and building small inputs."""

import io
import json
import math
import os
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from oddsledger.plans.equivalents import load_equivalent_sql
from oddsledger.schemas import (
    ARROW_TYPES,
    INPUT_TABLES,
    PUBLISHED_TABLES,
    to_arrow_schema,
)
from oddsledger.session import run_in_parallel
from oddsledger.sources.tables import Sources

DAY = 86400
JANUARY = 1704067200
FEBRUARY = JANUARY + 31 * DAY


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL query in DuckDB, with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point error."""
    actual_table = actual.toArrow()
    expected_table = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert actual_table.column_names == expected_table.column_names, (
        actual_table.column_names,
        expected_table.column_names,
    )
    assert actual_table.num_rows == expected_table.num_rows, (
        actual_table.num_rows,
        expected_table.num_rows,
    )
    for left, right in zip(
        _to_sorted_rows(actual_table), _to_sorted_rows(expected_table)
    ):
        assert all(map(_values_equal, left, right)), (left, right)


def assert_matches_equivalent_sql(
    spark: SparkSession, job: Callable, *folders: str
) -> None:
    def compare_results(folder: str) -> None:
        try:
            assert_same_rows(
                job(spark, folder), run_sql(load_equivalent_sql(job), folder)
            )
        except Exception as error:
            error.add_note(f"on the tables in {folder}")
            raise

    run_in_parallel(spark, compare_results, folders)


def make_input_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an input table from partial rows, filling omitted columns with nulls."""
    arrow_types = ARROW_TYPES | {"timestamp": pa.timestamp("us", "UTC")}
    schema = pa.schema(
        [(name, arrow_types[dtype]) for name, dtype in INPUT_TABLES[table].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def make_sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    dataframes = {
        name: spark.createDataFrame(make_input_table(name, rows))
        for name, rows in tables.items()
    }
    return Sources.from_frames(spark, dataframes)


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a folder as Parquet; omitted tables are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_binary_market(
    name: str, closes: list, resolved_at: list[int], **bar_columns: list
) -> dict:
    """Build source rows for a market that resolves to YES, with daily YES bars from ``JANUARY``."""
    yes_instrument_id = f"{name}-yes"
    bars = [
        {
            "price_bar_id": f"{name}-{day:04d}",
            "instrument_id": yes_instrument_id,
            "bar_period": "1 day",
        }
        | dict.fromkeys(["observed_at", "released_at"], JANUARY + day * DAY)
        | dict.fromkeys(["open", "close"], close)
        | {column: values[day] for column, values in bar_columns.items()}
        for day, close in enumerate(closes)
    ]
    resolutions = [
        {"resolution_id": f"{name}-r{i}", "market_id": name, "resolved_at": timestamp}
        | {"winning_outcome_instrument_id": yes_instrument_id}
        for i, timestamp in enumerate(resolved_at)
    ]
    return {
        "prediction_markets": [{"market_id": name, "market_kind": "binary"}],
        "prediction_outcomes": [
            {"instrument_id": yes_instrument_id, "market_id": name, "label": "Yes"}
        ],
        "price_bars": bars,
        "resolutions": resolutions,
    }


def make_market_sources(spark: SparkSession, *markets: dict) -> Sources:
    tables = {
        name: [row for market in markets for row in market[name]] for name in markets[0]
    }
    return make_sources(spark, **tables)


def make_parquet_bytes(table: str, rows: list[dict], **type_overrides: str) -> bytes:
    """Serialize partial rows of a published table to Parquet, optionally overriding column types."""
    schema = to_arrow_schema(PUBLISHED_TABLES[table].columns | type_overrides)
    stream = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(rows, schema), stream)
    return stream.getvalue()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*(columns or ["*"])).collect()), key=repr)


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    files = [path for path in folder.rglob("*") if path.is_file()]
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def parse_strict_json(text: str) -> object:
    """Parse JSON like ``json.loads``, but also raise ``ValueError`` on NaN and Infinity."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)
