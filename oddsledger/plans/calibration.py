"""Calibration reports comparing market-implied probabilities with observed outcome rates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from oddsledger.functions.dates import SECONDS_PER_DAY
from oddsledger.functions.numbers import floor_bucket, is_probability, probability_bin
from oddsledger.operators.markets import (
    BAR_ORDER,
    get_last_bar_before_resolution,
    filter_price_range,
)
from oddsledger.plans import views
from oddsledger.sources.tables import SourceLike, Sources, as_sources


def _hit_rate_aggregates(count_alias: str) -> list[Column]:
    return [
        count("*").alias(count_alias),
        avg("yes_won").alias("yes_rate"),
        avg("last_price").alias("avg_price"),
    ]


def _brier_score(price_column: str = "last_price", alias: str = "brier") -> Column:
    return avg((col(price_column) - col("yes_won")) ** 2).alias(alias)


def _last_close(condition: Column) -> Column:
    """Return an aggregate expression for the close of the last bar matching ``condition``."""
    return F.max(when(condition, struct(*BAR_ORDER, "close")))["close"]


def _aggregate_prices_at_first_resolution(
    sources: Sources, *aggregates: Column
) -> DataFrame:
    """Aggregate the YES bars of each resolved binary market and join its ``yes_won`` result."""
    bars = views.get_yes_candles(sources, views.get_settlement_times(sources))
    results = views.get_first_binary_results(sources).select("market_id", "yes_won")
    return bars.groupBy("market_id").agg(*aggregates).join(results, "market_id")


def calibration_points(
    spark: SparkSession, source: SourceLike, gate: str = "observed_at"
) -> DataFrame:
    """Join each resolution of a binary market to the market's last YES close.

    Markets whose last close is missing or outside 0.01 to 0.99 are excluded, with no fallback to an
    earlier bar. Pass ``gate="released_at"`` to use only bars available at resolution time.
    """
    sources = as_sources(spark, source)
    results = views.get_binary_results(sources)
    cutoffs = results.groupBy("market_id").agg(
        F.max("resolved_at").alias("resolved_at")
    )
    last_bars = get_last_bar_before_resolution(
        views.get_yes_candles(sources, cutoffs), gate
    )
    prices = filter_price_range(last_bars, "close").selectExpr(
        "market_id", "close AS last_price"
    )
    bucket = floor_bucket(col("last_price")).alias("price_bucket")
    points = results.join(prices, "market_id")
    return points.select("resolution_id", "market_id", "last_price", "yes_won", bucket)


def calibration_curve(
    spark: SparkSession, source: SourceLike, gate: str = "observed_at"
) -> DataFrame:
    """Compute the YES win rate for each 0.1-wide bin of the last price before resolution."""
    price_bin = probability_bin(col("last_price")).alias("bin")
    by_bin = calibration_points(spark, source, gate).groupBy(price_bin)
    return by_bin.agg(*_hit_rate_aggregates("n_markets")).orderBy("bin")


def calibration_by_category(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute the Brier score, log loss and Brier skill score of last prices per category."""
    sources = as_sources(spark, source)
    price = col("last_price")
    outcome_probability = when(col("yes_won") == 1, price).otherwise(1 - price)
    log_loss = avg(-log(outcome_probability)).alias("log_loss")
    base_rate_brier = col("yes_rate") * (1 - col("yes_rate"))
    return (
        calibration_points(spark, sources)
        .join(views.get_market_categories(sources), "market_id")
        .groupBy("category")
        .agg(*_hit_rate_aggregates("n_points"), _brier_score(), log_loss)
        .withColumn("skill", 1 - try_divide("brier", base_rate_brier))
    )


def calibration_by_horizon(
    spark: SparkSession, source: SourceLike, horizons: Sequence[int] = (0, 1, 7, 30)
) -> DataFrame:
    """Compute point-in-time calibration at each horizon, in days before the first resolution."""

    def price_at_horizon(days: int) -> Column:
        price = _last_close(
            col("released_at") <= col("resolved_at") - days * SECONDS_PER_DAY
        )
        return struct(lit(days).alias("horizon_days"), price.alias("last_price"))

    horizon_prices = array(*map(price_at_horizon, horizons)).alias("prices")
    markets = _aggregate_prices_at_first_resolution(
        as_sources(spark, source), horizon_prices
    )
    prices = filter_price_range(
        markets.select("yes_won", inline("prices")), "last_price"
    )
    price_bin = probability_bin(col("last_price")).alias("bin")
    return prices.groupBy("horizon_days", price_bin).agg(
        *_hit_rate_aggregates("n_markets"), _brier_score()
    )


def calibration_lookahead(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Measure the lookahead bias per category from using bars before they were released.

    Each binary market is priced twice at its first resolution: from the last observed bar and from
    the last released bar. Markets are included only if both closes are valid. ``repriced_markets``
    counts those where the two differ, and the gap between the Brier scores quantifies the bias.
    """
    sources = as_sources(spark, source)
    resolved_at = col("resolved_at")
    observed_price = col("observed_price")
    released_price = col("released_price")
    markets = _aggregate_prices_at_first_resolution(
        sources,
        _last_close(col("observed_at") <= resolved_at).alias("observed_price"),
        _last_close(col("released_at") <= resolved_at).alias("released_price"),
    )
    return (
        markets.filter(is_probability(observed_price) & is_probability(released_price))
        .join(views.get_market_categories(sources), "market_id")
        .groupBy("category")
        .agg(
            count("*").alias("market_count"),
            count_if(observed_price != released_price).alias("repriced_markets"),
            _brier_score("observed_price", "observed_brier"),
            _brier_score("released_price", "released_brier"),
        )
    )
