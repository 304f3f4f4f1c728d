"""Point-in-time views without look-ahead bias. Only ``released_at`` determines availability."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    struct,
    timestamp_seconds,
)

from oddsledger.config import DEFAULT_TIMESTAMP
from oddsledger.functions.dates import epoch_to_date, parse_iso
from oddsledger.functions.labels import market_status
from oddsledger.functions.numbers import is_probability
from oddsledger.operators.normalize import filter_daily_bars, get_first_resolution
from oddsledger.operators.relational import (
    latest_per_key,
    filter_by_keys,
    union_with_label,
)
from oddsledger.operators.temporal import as_of_join, filter_as_of
from oddsledger.plans import views
from oddsledger.sources.tables import SourceLike, as_sources

# SQL expressions for each fact table's id, instrument, event time and price.
_FACT_FIELDS = {
    "candles_1d": ("price_bar_id", "instrument_id", "observed_at", "close"),
    "resolutions": (
        "resolution_id",
        "winning_outcome_instrument_id",
        "resolved_at",
        "NULL",
    ),
    "trades": ("trade_id", "instrument_id", "observed_at", "price"),
}


def facts_known_at(
    spark: SparkSession, source: SourceLike, as_of: int = DEFAULT_TIMESTAMP
) -> DataFrame:
    """Return the candles, resolutions and trades that were available at ``as_of``."""
    sources = as_sources(spark, source)

    def get_known_facts(table: str) -> DataFrame:
        *event_cols, price = _FACT_FIELDS[table]
        facts = filter_as_of(views.get_source_rows(sources, table), as_of)
        projected = facts.selectExpr(*event_cols, "released_at", price)
        return projected.toDF(
            "row_id", "instrument_id", "event_at", "released_at", "price"
        )

    return union_with_label(
        "table_name", {table: get_known_facts(table) for table in _FACT_FIELDS}
    )


def catalog_known_at(
    spark: SparkSession, source: SourceLike, as_of: int = DEFAULT_TIMESTAMP
) -> DataFrame:
    """Return each outcome's status and last price as known at ``as_of``."""
    sources = as_sources(spark, source)
    is_listed = parse_iso(col("created_at")) <= timestamp_seconds(lit(as_of))
    listed_markets = sources["prediction_markets"].filter(is_listed)
    resolutions = filter_as_of(sources["resolutions"], as_of)
    results = get_first_resolution(resolutions, "winning_outcome_instrument_id")
    bars = filter_as_of(filter_daily_bars(sources["price_bars"]), as_of).filter(
        is_probability(col("close"))
    )
    last_bars = latest_per_key(bars, ["instrument_id"], ["observed_at", "price_bar_id"])
    return (
        filter_by_keys(sources["prediction_outcomes"], listed_markets, "market_id")
        .join(results, "market_id", "left")
        .join(last_bars, "instrument_id", "left")
        .select(
            "instrument_id",
            "market_id",
            "label",
            market_status(col("resolution_id")).alias("status"),
            (col("instrument_id") == col("winning_outcome_instrument_id")).alias("won"),
            col("close").alias("last_close"),
            col("observed_at").alias("last_observed_at"),
        )
    )


def daily_price_panel(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each instrument's latest known price at the end of each day, forward-filling gaps."""
    candles = views.get_candles(as_sources(spark, source))
    released_on = epoch_to_date(col("released_at")).alias("released_on")
    release_days = (
        candles.filter(col("released_at").isNotNull() & is_probability(col("close")))
        .groupBy("instrument_id", "market_id", released_on)
        .agg(F.max(struct("observed_at", "price_bar_id", "close")).alias("bar"))
    )
    # Aggregation leaves one row per instrument and day, which bounds the window partition size.
    window = Window.partitionBy("instrument_id").orderBy("released_on")
    days_until_next = datediff(lead("released_on").over(window), "released_on")
    intervals = release_days.withColumns(
        {"bar": F.max("bar").over(window), "days": coalesce(days_until_next, lit(1))}
    )
    day = date_add("released_on", col("offset"))
    return intervals.withColumn(
        "offset", explode(sequence(lit(0), col("days") - 1))
    ).select(
        "instrument_id",
        day.alias("day"),
        "market_id",
        "bar.close",
        "bar.observed_at",
        datediff(day, epoch_to_date(col("bar.observed_at"))).alias("age_days"),
    )


def trades_with_known_close(spark: SparkSession, source: SourceLike) -> DataFrame:
    """As-of join each trade to the latest daily close available at trade time."""
    sources = as_sources(spark, source)
    trades = sources["trades"].select(
        "trade_id", "instrument_id", "observed_at", "price"
    )
    bars = filter_daily_bars(sources["price_bars"]).filter(is_probability(col("close")))
    bar_cols = ["observed_at", "price_bar_id", "close"]
    matched = as_of_join(
        trades, bars, "instrument_id", ["observed_at", "trade_id"], bar_cols
    )
    return matched.selectExpr(
        *trades.columns,
        "known.price_bar_id",
        "known.observed_at AS bar_observed_at",
        "known.close AS known_close",
    )
