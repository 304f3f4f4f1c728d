"""Data quality rules shared by the source, release and stream audits."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from oddsledger.functions.labels import any_of
from oddsledger.functions.numbers import is_probability
from oddsledger.schemas import PUBLISHED_TABLES

PRICE_COLUMNS = ("open", "high", "low", "close")
# Tables whose natural key is checked for duplicates.
KEYED_TABLES = ("candles_1d", "markets", "resolutions", "trades")


class ForeignKey(NamedTuple):
    """A child table column that should reference a row in a parent table."""

    child: str
    column: str
    parent: str

    @property
    def parent_key(self) -> str:
        return PUBLISHED_TABLES[self.parent].key[0]


FOREIGN_KEYS = {
    "candle_outcome": ForeignKey("candles_1d", "instrument_id", "outcomes"),
    "trade_outcome": ForeignKey("trades", "instrument_id", "outcomes"),
    "winner_outcome": ForeignKey(
        "resolutions", "winning_outcome_instrument_id", "outcomes"
    ),
    "outcome_market": ForeignKey("outcomes", "market_id", "markets"),
    "resolution_market": ForeignKey("resolutions", "market_id", "markets"),
}


def ohlc_rules() -> dict[str, Column]:
    """Return the ten OHLCV violation conditions by name. A null comparison is not a violation."""
    high, low = col("high"), col("low")
    return (
        {f"high_below_{name}": high < col(name) for name in ("low", "open", "close")}
        | {f"low_above_{name}": low > col(name) for name in ("open", "close")}
        | {"negative_volume": col("volume") < 0}
        | {f"{name}_out_of_range": ~is_probability(col(name)) for name in PRICE_COLUMNS}
    )


def is_invalid_bar() -> Column:
    return any_of(ohlc_rules().values())


def has_null_time(table: str) -> Column:
    return any_of(col(name).isNull() for name in PUBLISHED_TABLES[table].times)


def is_released_early(table: str) -> Column:
    return col("released_at") < col(PUBLISHED_TABLES[table].event_time)


def conditional_counts(conditions: dict[str, Column]) -> list[Column]:
    """Return aggregates that count the rows matching each named condition."""
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def total(value: Column | str) -> Column:
    """Return a sum aggregate that defaults to 0 for empty input."""
    return coalesce(F.sum(value), lit(0))


def profile_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicate keys, ignoring rows with a null in any key column."""
    key_count = col("count")
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .count()
        .agg(
            total(key_count).alias("row_count"),
            count("*").alias("distinct_keys"),
            total(key_count - 1).alias("surplus_rows"),
            count_if(key_count > 1).alias("duplicated_keys"),
            coalesce(F.max(key_count), lit(0)).alias("largest_cluster"),
        )
    )
