"""Read a published release back as source tables, so every analysis can also run on a release."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    from_json,
    lit,
    unix_seconds,
    xxhash64,
)

from oddsledger.functions.dates import parse_iso
from oddsledger.functions.numbers import (
    finite_or_null,
    sortable_double,
    sortable_integer,
)
from oddsledger.schemas import NESTED_TYPES, SOURCE_DAILY_PERIOD
from oddsledger.sources.monthly import read_table


def read_as_source_table(spark: SparkSession, release: str, table: str) -> DataFrame:
    """Reconstruct the subset of a source table that a release contains."""

    def read_published(name: str) -> DataFrame:
        return read_table(spark, release, name)

    match table:
        case "prediction_markets":
            planned_seconds = unix_seconds(parse_iso(col("resolves_at_planned")))
            source_cols = {
                "resolves_at_planned": planned_seconds,
                "natural_id": lit(None),
            }
            return read_published("markets").withColumns(source_cols)
        case "prediction_outcomes":
            return read_published("outcomes")
        case "price_bars":
            source_cols = {
                "price_bar_id": _surrogate_bar_id(),
                "bar_period": lit(SOURCE_DAILY_PERIOD),
            }
            return read_published("candles_1d").withColumns(source_cols)
        case "resolutions" | "trades":
            return read_published(table)
        case "provider_market_ids":
            return _explode_external_ids(read_published("markets"), "market_id")
        case "provider_instrument_ids":
            candles_df = read_published("candles_1d")
            trades_df = read_published("trades")
            facts_df = candles_df.unionByName(trades_df, allowMissingColumns=True)
            return _explode_external_ids(facts_df, "instrument_id")
    raise ValueError(f"a release does not hold {table}")


def _surrogate_bar_id() -> Column:
    """Build a surrogate key for the unpublished ``price_bar_id``.

    Bars with the same timestamp sort by ``received_at``, then ``open``, then ``close``.
    """
    prices = [sortable_double(finite_or_null(col(name))) for name in ("open", "close")]
    tiebreaker = F.hex(xxhash64("instrument_id", "observed_at", "released_at"))
    return concat(sortable_integer(col("received_at")), *prices, tiebreaker)


def _explode_external_ids(df: DataFrame, id_col: str) -> DataFrame:
    entries = explode(from_json("external_ids", NESTED_TYPES["external_ids"]))
    distinct_df = df.select(id_col, "external_ids").distinct()
    return distinct_df.select(
        id_col, entries.alias("external_id_kind", "external_id_value")
    )
