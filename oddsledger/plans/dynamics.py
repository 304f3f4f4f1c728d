"""Price dynamics reports: jumps, per-category statistics and outcome price sum deviations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    stddev_samp,
    struct,
)

from oddsledger.functions.numbers import correlation, from_fixed_point, to_fixed_point
from oddsledger.operators.markets import (
    compute_daily_changes,
    get_daily_closes,
    with_daily_change,
    with_day_offset_values,
)
from oddsledger.plans import views
from oddsledger.sources.tables import SourceLike, as_sources


def price_jump_events(
    spark: SparkSession, source: SourceLike, min_jump: float = 0.1
) -> DataFrame:
    """Find daily price moves of at least ``min_jump``, with the closes one and seven days later."""
    closes = with_daily_change(
        get_daily_closes(views.get_candles(as_sources(spark, source)))
    )
    day_offsets = {"close_after_1": 1, "close_after_7": 7}
    jumps = with_day_offset_values(closes, "close", day_offsets).filter(
        F.abs("change") >= min_jump
    )
    return jumps.selectExpr(
        "instrument_id",
        "day",
        "market_id",
        "previous_close",
        "close",
        "change AS jump",
        *day_offsets
    )


def category_dynamics(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute volatility, share of flat days and autocorrelation of YES price changes by category."""
    sources = as_sources(spark, source)
    change = col("change")
    changes = compute_daily_changes(views.get_yes_candles(sources))
    return (
        with_day_offset_values(changes, "change", {"previous_change": -1})
        .join(views.get_market_categories(sources), "market_id")
        .groupBy("category")
        .agg(
            count_distinct("market_id").alias("market_count"),
            count("*").alias("change_count"),
            avg((change == 0).cast("int")).alias("flat_share"),
            avg(F.abs(change)).alias("mean_abs_change"),
            stddev_samp(change).alias("volatility"),
            correlation(col("previous_change"), change).alias("autocorrelation"),
        )
    )


def outcome_price_sums(
    spark: SparkSession, source: SourceLike, tolerance: float = 0.05
) -> DataFrame:
    """Find days when a market's outcomes all have closes that do not sum to 1 within tolerance."""
    sources = as_sources(spark, source)
    fixed_point_sum = F.sum(to_fixed_point(col("close")))
    favourite = min_by("instrument_id", struct(-col("close"), "instrument_id"))
    daily_sums = (
        get_daily_closes(views.get_candles(sources))
        .groupBy("market_id", "day")
        .agg(
            count("*").alias("outcome_count"),
            from_fixed_point(fixed_point_sum).alias("price_sum"),
            from_fixed_point(F.abs(fixed_point_sum - to_fixed_point(lit(1.0)))).alias(
                "deviation"
            ),
            favourite.alias("favourite_instrument_id"),
        )
    )
    outcome_counts = (
        views.get_instruments(sources)
        .groupBy("market_id")
        .agg(count("*").alias("outcome_count"))
    )
    return (
        daily_sums.filter((col("outcome_count") >= 2) & (col("deviation") > tolerance))
        .join(outcome_counts, ["market_id", "outcome_count"], "left_semi")
        .join(
            sources["prediction_markets"].select("market_id", "market_kind"),
            "market_id",
        )
        .select(
            "market_id",
            "day",
            "market_kind",
            "outcome_count",
            "price_sum",
            "favourite_instrument_id",
        )
    )
