"""Parse exported JSON lines into typed rows, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, from_json, lit, when

from oddsledger.config import DEFAULT_CONFIG
from oddsledger.functions.json_text import (
    as_json_text,
    cast_field,
    encode_json,
    parse_object,
)
from oddsledger.operators.normalize import build_license_struct
from oddsledger.schemas import NESTED_TYPES, get_published_table


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse rows of ``period`` and ``line`` into ``period``, ``record`` and ``rejected_line``.

    Valid lines populate ``record``, malformed lines are kept verbatim in ``rejected_line``, and
    blank lines leave both null.
    """
    fields = get_published_table(table).columns
    # Use a generator to parse once per row; a projection would be inlined into downstream filters.
    record = explode(array(parse_object(col("line"), fields)))
    is_malformed = col("record").isNull() & col("line").rlike(r"(?U)\S")
    return lines.select("period", "line", record.alias("record")).select(
        "period", "record", when(is_malformed, col("line")).alias("rejected_line")
    )


def _to_stored_column(name: str, data_type: str) -> Column:
    field = col("record")[name]
    if name == "external_ids":
        # Store IDs as strings because most JSON readers lose precision on a 77-digit number.
        as_strings = encode_json(from_json(field, NESTED_TYPES[name]))
        return coalesce(as_strings, as_json_text(field))
    if name == "license":
        # Fast path: nearly every row matches the default license exactly and can skip parsing.
        is_default = field == encode_json(build_license_struct(DEFAULT_CONFIG))
        return when(is_default, field).otherwise(as_json_text(field))
    return as_json_text(field) if name in NESTED_TYPES else cast_field(field, data_type)


def select_accepted_rows(parsed: DataFrame, table: str) -> DataFrame:
    """Cast accepted lines to the published schema. Missing or uncastable fields become null."""
    columns = get_published_table(table).columns
    typed_columns = [
        _to_stored_column(name, data_type).alias(name)
        for name, data_type in columns.items()
    ]
    return parsed.filter(col("record").isNotNull()).select(*typed_columns, "period")


def select_rejected_lines(parsed: DataFrame, table: str) -> DataFrame:
    return parsed.filter(col("rejected_line").isNotNull()).select(
        lit(table).alias("table_name"), "period", col("rejected_line").alias("line")
    )
