"""Strict JSON parsing and encoding with Spark's built-in functions."""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    replace,
    size,
    to_json,
    transform,
    when,
    xxhash64,
)

from oddsledger.functions.numbers import parse_numeric
from oddsledger.schemas import to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _parse_single_value(
    text: Column,
    data_type: str,
    sentinel_template: str,
    read_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse text into a one-element array, or return null unless it is exactly one JSON value.

    ``from_json`` ignores trailing content after a complete value, so the text is parsed as the
    middle element of an array between two sentinels. Each sentinel is the text's hash, formatted
    as a ``data_type`` value by ``sentinel_template``. Input that adds an element, or closes the
    array and opens another, fails the sentinel check. ``transform`` binds the result so that it
    is parsed only once.
    """
    digest = xxhash64(text).cast("string")
    sentinel = replace(lit(sentinel_template), lit("?"), digest)
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    parsed = from_json(
        wrapped, f"items array<{data_type}>, broken string", _STRICT_JSON_OPTIONS
    )

    def extract_if_valid(result: Column) -> Column:
        items = result["items"]
        first, last = (read_sentinel(get(items, index)) for index in (0, 2))
        is_well_formed = result["broken"].isNull() & (size(items) == 3)
        return when(
            is_well_formed & (first == digest) & (last == first), F.slice(items, 2, 1)
        )

    return transform(array(parsed), extract_if_valid)[0]


def is_strict_json(text: Column) -> Column:
    """Check for one strict JSON value: no single quotes, unquoted strings or trailing content."""
    return _parse_single_value(
        text, "string", '"?"', lambda sentinel: sentinel
    ).isNotNull()


def parse_object(text: Column, fields: Collection[str]) -> Column:
    """Parse ``fields`` of a strict JSON object as strings. Return null for any other input."""
    schema = f"struct<{to_ddl(dict.fromkeys(fields, 'string'))}>"
    key = next(iter(fields))
    return _parse_single_value(
        text, schema, f'{{"{key}":"?"}}', lambda sentinel: sentinel[key]
    )[0]


def parse_list(text: Column) -> Column:
    """Parse a strict JSON array into an array of strings. Return null for any other input."""
    return _parse_single_value(
        text, "array<string>", '["?"]', lambda sentinel: get(sentinel, 0)
    )[0]


def cast_field(text: Column, data_type: str) -> Column:
    """Cast a parsed field to its declared type, returning null if the cast fails."""
    if data_type == "string":
        return text
    return (
        text.try_cast(data_type)
        if data_type == "boolean"
        else parse_numeric(text, data_type)
    )


def encode_json(value: Column) -> Column:
    """Serialize a struct, array or map as compact JSON, keeping null fields. Null stays null."""
    return to_json(value, {"ignoreNullFields": "false"})


def as_json_text(field: Column) -> Column:
    """Convert a parsed field to valid JSON, re-quoting plain strings that parsing unquoted."""
    json_array = to_json(array(field))
    quoted = json_array.substr(lit(2), length(json_array) - 2)
    return when(field.isNull() | is_strict_json(field), field).otherwise(quoted)
