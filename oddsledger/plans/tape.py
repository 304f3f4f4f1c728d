"""Trade tape jobs: real executions, synthetic marks, daily bars and most-traded instruments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    unix_seconds,
)

from oddsledger.config import DEFAULT_CONFIG, ReleaseConfig
from oddsledger.functions.dates import SECONDS_PER_DAY, epoch_to_date, end_of_day
from oddsledger.functions.labels import is_synthetic_mark
from oddsledger.functions.numbers import is_probability
from oddsledger.operators.checks import total
from oddsledger.operators.markets import exclude_derived_trades
from oddsledger.operators.normalize import enrich_trades, flag_derived_trades
from oddsledger.operators.trades import (
    dedupe_trades,
    parse_polls,
    filter_price_changes,
    tick_struct,
    with_period,
)
from oddsledger.plans import views
from oddsledger.session import new_scratch_folder
from oddsledger.sources.tables import SourceLike, as_sources


def genuine_trades(
    spark: SparkSession, source: SourceLike, config: ReleaseConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return deduplicated real executions, excluding synthetic marks."""
    sources = as_sources(spark, source)
    trades_df = flag_derived_trades(with_period(sources["trades"]), config)
    # Most rows are marks. A mark can win deduplication over a real trade only if that trade's
    # trade_id has the mark prefix, so if none does, filter the marks out before the shuffle.
    if trades_df.filter(col("trade_id").startswith(config.mark_prefix)).isEmpty():
        trades_df = exclude_derived_trades(trades_df)
    executions_df = exclude_derived_trades(dedupe_trades(trades_df))
    return enrich_trades(executions_df, sources["prediction_outcomes"]).select(
        "trade_id",
        "instrument_id",
        "market_id",
        "outcome_label",
        "external_trade_id",
        "observed_at",
        "released_at",
        "price",
        "size",
        "side",
    )


def marks_from_polls(
    spark: SparkSession,
    source: SourceLike,
    invalid_out: str | None = None,
    config: ReleaseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Derive one synthetic mark per polled price change, and save invalid polls to a new folder."""
    polls_df = parse_polls(as_sources(spark, source)["price_polls"])
    invalid_df = polls_df.filter(col("price").isNull()).drop("price")
    invalid_df.write.parquet(invalid_out or new_scratch_folder(spark, "invalid-polls"))
    return filter_price_changes(polls_df).select(
        "poll_id",
        "instrument_id",
        unix_seconds("polled_at").alias("observed_at"),
        "price",
        "previous_price",
        lit(0.0).alias("size"),
        lit(None).cast("string").alias("side"),
        lit(True).alias("derived"),
        lit(config.derivation_method).alias("derivation_method"),
    )


def daily_bars_from_trades(
    spark: SparkSession, source: SourceLike, config: ReleaseConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate deduplicated trades into daily OHLCV bars.

    A bar's ``released_at`` is the later of the end of its day and its trades' latest release time.
    """
    deduped_df = dedupe_trades(as_sources(spark, source)["trades"], scope="global")
    return (
        deduped_df.filter(is_probability(col("price")))
        .groupBy("instrument_id", epoch_to_date(col("observed_at")).alias("day"))
        .agg(
            F.min(tick_struct())["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(tick_struct())["price"].alias("close"),
            total("size").alias("volume"),
            count("*").alias("trade_count"),
            count_if(
                is_synthetic_mark(col("external_trade_id"), config.mark_prefix)
            ).alias("mark_count"),
            F.max("released_at").alias("released_at"),
        )
        .withColumn("released_at", greatest("released_at", end_of_day(col("day"))))
    )


def candles_against_tape(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile each candle with the published trades in the 24 hours up to its close.

    Returns the number of trades with a valid price, how many fall outside the candle's range, the
    trades' low, high and last price, and the difference between the two closes.
    """
    sources = as_sources(spark, source)
    price = col("price")

    def to_day_bucket(seconds: Column) -> Column:
        """Bucket by day, including the closing midnight, so most candles span a single bucket."""
        return floor((seconds - 1) / SECONDS_PER_DAY)

    deduped_df = dedupe_trades(with_period(sources["trades"])).filter(
        is_probability(price)
    )
    trades_df = deduped_df.withColumn("day", to_day_bucket(col("observed_at")))
    candles_df = views.get_source_rows(sources, "candles_1d").withColumn(
        "span", struct(col("observed_at").alias("end"), "low", "high")
    )
    span_end = col("span.end")
    join_keys = ["instrument_id", "span"]
    day_buckets = explode(
        sequence(to_day_bucket(span_end - SECONDS_PER_DAY + 1), to_day_bucket(span_end))
    ).alias("day")
    # Deduplicate the spans so that duplicate candles are joined to their trades only once.
    spans_df = candles_df.select(*join_keys).distinct().select("*", day_buckets)
    joined_df = trades_df.join(spans_df, ["instrument_id", "day"])
    is_out_of_range = (price < col("span.low")) | (price > col("span.high"))
    trade_stats_df = (
        joined_df.filter(
            col("observed_at").between(span_end - SECONDS_PER_DAY + 1, span_end)
        )
        .groupBy(*join_keys)
        .agg(
            count("*").alias("trade_count"),
            count_if(is_out_of_range).alias("outside_trades"),
            F.min(price).alias("tape_low"),
            F.max(price).alias("tape_high"),
            F.max(tick_struct())["price"].alias("tape_close"),
        )
    )
    close_gap = (col("close") - col("tape_close")).alias("close_gap")
    candle_columns = "price_bar_id", "instrument_id", "observed_at", "close"
    return candles_df.join(trade_stats_df, join_keys).select(
        *candle_columns, *trade_stats_df.drop(*join_keys).columns, close_gap
    )


def approx_busiest_instruments(
    spark: SparkSession, source: SourceLike, one_in: int = 200
) -> DataFrame:
    """Return the instruments that account for at least ``1 / one_in`` of a month's trades.

    The counts are exact, since partial aggregation before the shuffle costs no more than a sketch.
    """
    trades_df = with_period(as_sources(spark, source)["trades"])
    counts_df = trades_df.groupBy("period", "instrument_id").agg(
        count("*").alias("approx_rows")
    )
    monthly_totals_df = counts_df.groupBy("period").agg(
        F.sum("approx_rows").alias("month_rows")
    )
    return counts_df.join(monthly_totals_df, "period").filter(
        col("approx_rows") * one_in >= col("month_rows")
    )
