"""Exploratory summaries: top markets, resolution outcomes and data coverage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    substring_index,
    transform,
)

from oddsledger.functions.dates import SECONDS_PER_DAY, epoch_to_date, month_of_epoch
from oddsledger.functions.labels import category_name, is_side, market_status
from oddsledger.functions.numbers import conditional_percent, round_scaled
from oddsledger.operators.checks import conditional_counts, total
from oddsledger.operators.normalize import filter_daily_bars
from oddsledger.operators.relational import top_k
from oddsledger.operators.series import exact_quantiles
from oddsledger.plans import views
from oddsledger.session import checkpoint, materialize
from oddsledger.sources.tables import SourceLike, Sources, as_sources

# 2**14 registers per sketch give a standard error below 1%.
_SKETCH_PRECISION = 14


def top_markets(
    spark: SparkSession,
    source: SourceLike,
    k: int = 10,
    digits: int = 2,
    keep_nulls: bool = False,
) -> DataFrame:
    """Return the top ``k`` markets by volume, in millions. ``keep_nulls`` ranks nulls last."""
    sources = as_sources(spark, source)
    volume = col("total_volume_usd")
    markets = sources["prediction_markets"]
    candidates = markets if keep_nulls else markets.filter(volume.isNotNull())
    ranked = top_k(candidates, [volume.desc_nulls_last(), "market_id"], k)
    with_status = ranked.join(views.get_settlement_times(sources), "market_id", "left")
    return with_status.orderBy("rank").select(
        "rank",
        "market_id",
        "title",
        "category",
        market_status(col("resolved_at")).alias("status"),
        round_scaled(volume / 1e6, digits).alias("volume_m_usd"),
    )


def outcomes_by_category(
    spark: SparkSession, source: SourceLike, k: int = 15
) -> DataFrame:
    """Count binary markets' YES and NO results in the ``k`` categories with most resolutions."""
    sources = as_sources(spark, source)
    label = col("winning_outcome_label")
    return (
        views.get_binary_results(sources)
        .join(views.get_market_categories(sources), "market_id")
        .groupBy("category")
        .agg(
            count("*").alias("resolved_markets"),
            *conditional_counts(
                {"yes_count": is_side(label, "yes"), "no_count": is_side(label, "no")}
            ),
            round_scaled(conditional_percent(is_side(label, "yes")), 1).alias(
                "yes_pct"
            ),
        )
        .orderBy(desc("resolved_markets"), "category")
        .limit(k)
    )


def resolution_timing(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Summarize the delay in days between planned and first actual resolution, per category."""
    sources = as_sources(spark, source)
    delay = col("delay")
    delays = checkpoint(
        sources["prediction_markets"]
        .filter("resolves_at_planned <> 0")
        .join(views.get_settlement_times(sources), "market_id")
        .select(
            category_name(col("category")).alias("category"),
            ((col("resolved_at") - col("resolves_at_planned")) / SECONDS_PER_DAY).alias(
                "delay"
            ),
        )
    )
    summary = delays.groupBy("category").agg(
        count("*").alias("market_count"),
        *conditional_counts({"early_count": delay < -1, "late_count": delay > 1}),
        avg(delay).alias("mean_delay_days"),
    )
    quantiles = {"median_delay_days": 0.5, "p90_delay_days": 0.9}
    return summary.join(
        exact_quantiles(delays, ["category"], "delay", quantiles), "category"
    )


def _count_monthly_bars(sources: Sources) -> DataFrame:
    """Count candles per instrument and ``period``, before the join to avoid shuffling raw bars."""
    period = month_of_epoch(col("observed_at")).alias("period")
    counts = (
        filter_daily_bars(sources["price_bars"])
        .groupBy("instrument_id", period)
        .count()
    )
    return counts.join(views.get_instruments(sources), "instrument_id")


def monthly_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count daily bars and distinct markets per month."""
    by_month = _count_monthly_bars(as_sources(spark, source)).groupBy("period")
    months = by_month.agg(
        F.sum("count").alias("bar_count"),
        count_distinct("market_id").alias("unique_markets"),
    )
    return months.withColumnRenamed("period", "month").orderBy("month")


def coverage_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the number of months with candles, total bars and the peak month (earliest if tied)."""
    by_month = _count_monthly_bars(as_sources(spark, source)).groupBy("period")
    months = by_month.agg(F.sum("count").alias("count"))
    return months.agg(
        count("*").alias("month_count"),
        total("count").alias("total_bars"),
        min_by("period", struct(-col("count"), "period")).alias("peak_month"),
        F.max("count").alias("peak_bars"),
    )


def candle_gaps(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find the ranges of missing days within each series, which row-based windows would hide."""
    sources = as_sources(spark, source)
    # The collected set has at most one entry per calendar day, regardless of the bar count.
    days = sort_array(collect_set(epoch_to_date(col("observed_at")))).alias("days")
    instrument_days = (
        filter_daily_bars(sources["price_bars"]).groupBy("instrument_id").agg(days)
    )

    def gap_after(day: Column, index: Column) -> Column:
        next_day = get("days", index + 1)
        return struct(
            date_add(day, 1).alias("gap_start"),
            date_sub(next_day, 1).alias("gap_end"),
            (datediff(next_day, day) - 1).alias("missing_days"),
        )

    gap_array = F.filter(
        transform("days", gap_after), lambda gap: gap["missing_days"] > 0
    )
    gaps = instrument_days.select("instrument_id", inline(gap_array))
    return gaps.join(views.get_instruments(sources).distinct(), "instrument_id")


def build_coverage_sketches(sources: Sources) -> DataFrame:
    """Return each month's bar count and HyperLogLog sketches of its markets and instruments."""
    by_month = _count_monthly_bars(sources).groupBy("period")
    return by_month.agg(
        F.sum("count").alias("bar_count"),
        hll_sketch_agg("market_id", _SKETCH_PRECISION).alias("markets"),
        hll_sketch_agg("instrument_id", _SKETCH_PRECISION).alias("instruments"),
    )


def merge_coverage_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up ``build_coverage_sketches`` output into monthly, yearly and overall estimates."""
    rollup_periods = array("period", substring_index("period", "-", 1), lit("all"))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("markets", "instruments")
    ]
    by_period = sketches.withColumn("period", explode(rollup_periods)).groupBy("period")
    return by_period.agg(F.sum("bar_count").alias("bar_count"), *estimates)


def approx_coverage(
    spark: SparkSession, source: SourceLike, out: str | None = None
) -> DataFrame:
    """Store monthly coverage sketches in a new folder, and estimate distinct counts from them."""
    return merge_coverage_sketches(
        materialize(build_coverage_sketches(as_sources(spark, source)), out)
    )
