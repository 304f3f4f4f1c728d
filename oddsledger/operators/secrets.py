"""Prevent credentials from being published, and scan records for leaked secrets."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    col,
    concat_ws,
    count,
    explode,
    lit,
    map_keys,
    map_values,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from oddsledger.functions.labels import any_of
from oddsledger.session import create_metadata_df

# Substrings typical of JWTs, API keys, database roles, settings and connection strings.
SECRET_PATTERNS = ("eyJ", "sk-", "service_role", "SUPABASE", "postgres://")

_LEAK_MESSAGE = "a record holds part of the source credential"


class CredentialLeakError(RuntimeError):
    """Raised when a write is aborted because it would have published the source credential."""


def _extract_string_columns(column: Column, data_type: DataType) -> list[Column]:
    """Recursively extract all string and string array expressions from a column."""
    if isinstance(data_type, StringType):
        return [column]
    if isinstance(data_type, ArrayType):
        return _extract_string_columns(column, data_type.elementType)
    if isinstance(data_type, MapType):
        return _extract_string_columns(
            map_keys(column), data_type.keyType
        ) + _extract_string_columns(map_values(column), data_type.valueType)
    if isinstance(data_type, StructType):
        return [
            expr
            for field in data_type
            for expr in _extract_string_columns(column[field.name], field.dataType)
        ]
    return []


def contains_secret_fragment(records: DataFrame, fragment: str) -> Column:
    """Check whether any string in a record, including nested values and map keys, has the fragment.

    Both the raw and JSON-escaped forms are matched. The fragment is passed as a scalar subquery
    because a literal would appear in query plans and logs.
    """
    string_columns = [
        expr
        for field in records.schema
        for expr in _extract_string_columns(col(field.name), field.dataType)
    ]

    def contains_variant(variant: str) -> Column:
        secret = create_metadata_df(
            records.sparkSession, [(variant,)], "fragment string"
        ).scalar()
        return concat_ws("\x00", *string_columns).contains(secret)

    return any_of(
        map(
            contains_variant, {fragment, json.dumps(fragment, ensure_ascii=False)[1:-1]}
        )
    )


def fail_on_secret_leak(records: DataFrame, fragment: str | None) -> DataFrame:
    """Add an assertion that fails any job processing a record that contains the fragment."""
    if not fragment:
        return records
    return records.filter(
        assert_true(
            ~contains_secret_fragment(records, fragment), _LEAK_MESSAGE
        ).isNull()
    )


def is_credential_leak(error: Exception) -> bool:
    """Return whether the error was raised by the ``fail_on_secret_leak`` assertion."""
    return f"[USER_RAISED_EXCEPTION] {_LEAK_MESSAGE}" in str(error)


@contextmanager
def reporting_leaks(table: str) -> Iterator[None]:
    """Re-raise a failed leak assertion as a ``CredentialLeakError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if not is_credential_leak(error):
            raise
        raise CredentialLeakError(f"{table} was not written: {_LEAK_MESSAGE}") from None


def contains_any_pattern(
    columns: Sequence[str], patterns: Sequence[str] = SECRET_PATTERNS
) -> Column:
    """Check whether any of the given string columns contains any of the patterns."""
    concatenated = concat_ws("\x00", *columns)
    return any_of(concatenated.contains(pattern) for pattern in patterns)


def count_secret_matches(
    df: DataFrame, patterns: Sequence[str] = SECRET_PATTERNS
) -> DataFrame:
    """Count matching rows per string column and pattern in one pass, without returning the text."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    # Matches are rare, so filter before unpivoting.
    return (
        df.filter(contains_any_pattern(string_columns, patterns))
        .unpivot([], string_columns, "column_name", "text")
        .withColumn("pattern", explode(lit(list(patterns))))
        .filter("contains(text, pattern)")
        .groupBy("column_name", "pattern")
        .agg(count("*").alias("matching_rows"))
    )
