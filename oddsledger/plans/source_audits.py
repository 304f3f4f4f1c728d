"""Data quality audits that detect defects in the source tables before a release is built."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    trunc,
    when,
)

from oddsledger.functions.dates import epoch_to_date, date_to_month, month_of_epoch
from oddsledger.operators.checks import (
    KEYED_TABLES,
    PRICE_COLUMNS,
    FOREIGN_KEYS,
    ForeignKey,
    conditional_counts,
    profile_duplicates,
    is_invalid_bar,
    is_released_early,
    ohlc_rules,
    total,
)
from oddsledger.operators.relational import (
    deterministic_sample,
    union_with_label,
    find_orphans,
)
from oddsledger.operators.secrets import SECRET_PATTERNS, count_secret_matches
from oddsledger.operators.trades import arrival_rank
from oddsledger.plans.views import get_candidate_rows, get_instruments, get_source_rows
from oddsledger.schemas import FACT_TABLES, PUBLISHED_TABLES, SOURCE_TABLES
from oddsledger.sources.tables import SourceLike, Sources, as_sources


def _count_foreign_key_usage(sources: Sources, fk: ForeignKey) -> DataFrame:
    """Count the ``rows`` per foreign key value, and flag it ``known`` if its parent exists."""
    children_by_key = get_candidate_rows(sources, fk.child).groupBy(
        col(fk.column).alias("key")
    )
    parent_keys_df = get_candidate_rows(sources, fk.parent).select(
        col(fk.parent_key).alias("key"), lit(True).alias("known")
    )
    return (
        children_by_key.agg(count("*").alias("rows"))
        .join(parent_keys_df, "key", "left")
        .fillna(False, "known")
    )


def audit_cutoff(spark: SparkSession, source: SourceLike, cutoff: int) -> DataFrame:
    """Count each table's facts on either side of the cutoff, to tell timing gaps from data loss."""
    sources = as_sources(spark, source)

    def count_by_cutoff(table: str) -> DataFrame:
        is_within_cutoff = col(PUBLISHED_TABLES[table].event_time) <= cutoff
        conditions = {
            "after_cutoff": ~is_within_cutoff,
            "at_or_before": is_within_cutoff,
            "arrived_after": is_within_cutoff & (col("received_at") > cutoff),
        }
        return get_source_rows(sources, table).agg(*conditional_counts(conditions))

    return union_with_label(
        "table_name", {table: count_by_cutoff(table) for table in FACT_TABLES}
    )


def audit_ohlc(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the candles that violate each price and volume rule, and report the price range."""
    return get_source_rows(as_sources(spark, source), "candles_1d").agg(
        count("*").alias("candle_count"),
        *conditional_counts(ohlc_rules() | {"bad_candles": is_invalid_bar()}),
        F.min(least(*PRICE_COLUMNS)).alias("min_price"),
        F.max(greatest(*PRICE_COLUMNS)).alias("max_price"),
    )


def audit_point_in_time(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count facts that have a null timestamp or were released before their event time."""
    sources = as_sources(spark, source)

    def count_violations(table: str) -> DataFrame:
        spec = PUBLISHED_TABLES[table]
        violations = {
            "released_early": is_released_early(table),
            "null_event_time": col(spec.event_time).isNull(),
        } | {
            f"null_{name}": col(name).isNull() if name in spec.times else lit(False)
            for name in ("source_timestamp", "received_at", "released_at")
        }
        return get_source_rows(sources, table).agg(
            count("*").alias("row_count"), *conditional_counts(violations)
        )

    return union_with_label(
        "table_name", {table: count_violations(table) for table in FACT_TABLES}
    )


def audit_duplicates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Profile duplicates of each table's natural key."""
    sources = as_sources(spark, source)
    profiles = {
        table: profile_duplicates(
            get_source_rows(sources, table), PUBLISHED_TABLES[table].key
        )
        for table in KEYED_TABLES
    }
    return union_with_label("table_name", profiles)


def duplicate_trade_clusters(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List duplicated trade events, with the copy to keep and whether all copies are identical."""
    trades_df = as_sources(spark, source)["trades"].dropna(subset="external_trade_id")
    payload = struct("instrument_id", "observed_at", "price", "size")
    months = collect_set(month_of_epoch(col("observed_at")))
    return (
        trades_df.groupBy("external_trade_id")
        .agg(
            count("*").alias("copies"),
            F.size(months).cast("bigint").alias("months"),
            F.min(arrival_rank())["trade_id"].alias("kept_trade_id"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            (F.min(payload) == F.max(payload)).alias("identical"),
        )
        .filter("copies > 1")
    )


def revised_bars(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List candles with multiple versions, and whether the values changed between versions.

    A backtest that uses only the latest version has look-ahead bias, as those prices were not
    available at the time. Versions are ordered by release time, nulls last.
    """
    candles_df = get_source_rows(as_sources(spark, source), "candles_1d")
    version_order = struct(
        col("released_at").isNull(), "released_at", "price_bar_id", "close"
    )
    ohlcv = struct(*PRICE_COLUMNS, "volume")
    return (
        candles_df.groupBy("instrument_id", "observed_at")
        .agg(
            count("*").alias("versions"),
            F.min("released_at").alias("first_released_at"),
            F.max("released_at").alias("last_released_at"),
            F.min(version_order)["close"].alias("first_close"),
            F.max(version_order)["close"].alias("last_close"),
            (F.min(ohlcv) != F.max(ohlcv)).alias("revised"),
        )
        .filter("versions > 1")
    )


def conflicting_resolutions(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List markets with multiple resolutions or a winning outcome that belongs to another market.

    These skew calibration and backtests, which count a market once per resolution.
    """
    sources = as_sources(spark, source)
    winner_column = "winning_outcome_instrument_id"
    instruments_df = get_instruments(sources).toDF(winner_column, "winner_market_id")
    return (
        sources["resolutions"]
        .join(instruments_df, winner_column, "left")
        .groupBy("market_id")
        .agg(
            count("*").alias("resolution_count"),
            count_distinct(winner_column).alias("distinct_winners"),
            count_if(col("winner_market_id") != col("market_id")).alias(
                "foreign_winners"
            ),
            F.min("resolved_at").alias("first_resolved_at"),
            F.max("resolved_at").alias("last_resolved_at"),
        )
        .filter("resolution_count > 1 OR foreign_winners > 0")
    )


def audit_foreign_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the rows whose parent is missing, for each of the five foreign keys."""
    sources = as_sources(spark, source)
    is_orphan = col("key").isNotNull() & ~col("known")
    metrics = [
        total("rows").alias("child_rows"),
        total(when(col("key").isNull(), col("rows"))).alias("null_rows"),
        total(when(is_orphan, col("rows"))).alias("missing_rows"),
        count_if(is_orphan).alias("missing_keys"),
    ]
    usage = {
        name: _count_foreign_key_usage(sources, fk).agg(*metrics)
        for name, fk in FOREIGN_KEYS.items()
    }
    return union_with_label("relation", usage)


def orphan_rows(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the rows whose parent is missing, so that they can be repaired upstream."""
    sources = as_sources(spark, source)

    def list_orphans(fk: ForeignKey) -> DataFrame:
        child_df = get_candidate_rows(sources, fk.child)
        parent_df = get_candidate_rows(sources, fk.parent)
        child_keys_df = child_df.select(child_df.columns[0], fk.column).toDF(
            "row_id", "missing_key"
        )
        parent_keys_df = parent_df.select(col(fk.parent_key).alias("missing_key"))
        return find_orphans(child_keys_df, parent_keys_df, "missing_key").select(
            "row_id", "missing_key"
        )

    return union_with_label(
        "relation", {name: list_orphans(fk) for name, fk in FOREIGN_KEYS.items()}
    )


def bar_population(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the daily bars in total, for prediction markets and for all other instruments."""
    row_count = col("rows")
    has_parent = col("known")
    counts_df = _count_foreign_key_usage(
        as_sources(spark, source), FOREIGN_KEYS["candle_outcome"]
    ).agg(
        total(row_count).alias("total_1d_bars"),
        total(when(has_parent, row_count)).alias("prediction_market_1d_bars"),
        total(when(~has_parent, row_count)).alias("non_prediction_1d_bars"),
    )
    return counts_df.unpivot([], counts_df.columns, "label", "cnt")


def audit_month_gaps(spark: SparkSession, source: SourceLike) -> DataFrame:
    """List the calendar months with no data between each fact table's first and last month."""
    sources = as_sources(spark, source)

    def get_distinct_months(table: str) -> DataFrame:
        month = trunc(epoch_to_date(col(PUBLISHED_TABLES[table].event_time)), "month")
        return (
            get_source_rows(sources, table)
            .select(month.alias("previous_month"))
            .distinct()
        )

    month_window = Window.partitionBy("table_name").orderBy("previous_month")
    gap_start = add_months("previous_month", 1)
    gap_end = add_months("next_month", -1)
    gaps_df = (
        union_with_label(
            "table_name", {table: get_distinct_months(table) for table in FACT_TABLES}
        )
        .withColumn("next_month", lead("previous_month").over(month_window))
        .filter(gap_start <= gap_end)
        .withColumn(
            "missing_month",
            explode(sequence(gap_start, gap_end, expr("INTERVAL 1 MONTH"))),
        )
    )
    month_columns = ("missing_month", "previous_month", "next_month")
    return gaps_df.select(
        "table_name", *[date_to_month(col(name)).alias(name) for name in month_columns]
    )


def audit_secrets(
    spark: SparkSession, source: SourceLike, patterns: Sequence[str] = SECRET_PATTERNS
) -> DataFrame:
    """Scan every string column of the seven source tables for credential-like values."""
    sources = as_sources(spark, source)
    matches = {
        name: count_secret_matches(sources[name], patterns) for name in SOURCE_TABLES
    }
    return union_with_label("table_name", matches)


def sample_for_audit(
    spark: SparkSession, source: SourceLike, size: int = 2000, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of each table's row IDs, for spot-checking a large release."""
    sources = as_sources(spark, source)

    def sample_row_ids(table: str) -> DataFrame:
        df = get_source_rows(sources, table)
        return deterministic_sample(
            df.select(df.columns[0]).toDF("row_id"), "row_id", size, seed
        )

    return union_with_label(
        "table_name", {table: sample_row_ids(table) for table in PUBLISHED_TABLES}
    )


def approx_release_latency(
    spark: SparkSession, source: SourceLike, accuracy: int = 2000
) -> DataFrame:
    """Estimate event-to-release latency percentiles; the rank error is at most ``1 / accuracy``."""
    sources = as_sources(spark, source)

    def compute_latencies(table: str) -> DataFrame:
        event_time = col(PUBLISHED_TABLES[table].event_time)
        return (
            get_source_rows(sources, table)
            .filter(col("released_at").isNotNull())
            .select(
                month_of_epoch(event_time).alias("period"),
                (col("released_at") - event_time).alias("seconds"),
            )
        )

    percentiles = (50, 95, 99)
    estimates = percentile_approx("seconds", [p / 100 for p in percentiles], accuracy)
    return (
        union_with_label(
            "table_name", {table: compute_latencies(table) for table in FACT_TABLES}
        )
        .groupBy("table_name", "period")
        .agg(
            count("*").alias("row_count"),
            *[estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
            F.max("seconds").alias("max_seconds"),
        )
    )
