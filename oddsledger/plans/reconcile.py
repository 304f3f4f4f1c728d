"""Reconcile the source tables with a release that was published from them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, when

from oddsledger.config import DEFAULT_CONFIG
from oddsledger.functions.dates import epoch_to_date, month_of_epoch
from oddsledger.operators.checks import total
from oddsledger.operators.normalize import filter_daily_bars
from oddsledger.operators.relational import union_with_label
from oddsledger.operators.trades import event_key
from oddsledger.plans import views
from oddsledger.plans.publish import read_release_limits, write_parquet_monthly
from oddsledger.plans.records import release_records
from oddsledger.schemas import PUBLISHED_TABLES
from oddsledger.session import new_scratch_folder
from oddsledger.sources.monthly import read_table
from oddsledger.sources.storage import qualify_path
from oddsledger.sources.tables import SourceLike, Sources, as_sources


def _publish_trial_release(
    sources: Sources, tables: Sequence[str], cutoff: int | None
) -> str:
    """Publish tables to a scratch folder to reconcile against when no release is provided."""
    release = new_scratch_folder(sources.spark, "release")
    records = {
        table: partial(
            release_records, sources, table, DEFAULT_CONFIG, cutoff, placed=True
        )
        for table in tables
    }
    write_parquet_monthly(sources.spark, records, release)
    return release


def _count_unpublished_rows(
    sources: Sources, table: str, cutoff: int | None
) -> DataFrame:
    """Count a table's source rows and its unpublished rows by mutually exclusive reason."""
    spec = PUBLISHED_TABLES[table]
    df = views.get_candidate_rows(sources, table)
    has_cutoff = spec.times and cutoff is not None
    is_after_cutoff = (
        col(spec.event_time) > cutoff if has_cutoff else lit(False)
    ).alias("late")
    is_orphan = lit(False)
    duplicate_count = lit(0)
    if table == "candles_1d":
        per_instrument = df.groupBy(is_after_cutoff, "instrument_id").count()
        group_counts = per_instrument.join(
            views.get_instruments(sources), "instrument_id", "left"
        )
        is_orphan = col("market_id").isNull()
    elif table == "trades":
        group_counts = df.groupBy(
            is_after_cutoff, month_of_epoch(col("observed_at")), event_key()
        ).count()
        duplicate_count = col("count") - 1
    else:
        group_counts = df.groupBy(is_after_cutoff).count()
    return group_counts.agg(
        total("count").alias("source_rows"),
        total(when(is_orphan, col("count"))).alias("orphan_rows"),
        total(when(~is_orphan & col("late"), col("count"))).alias("after_cutoff"),
        total(when(~col("late"), duplicate_count)).alias("duplicate_rows"),
    )


def audit_row_counts(
    spark: SparkSession,
    source: SourceLike,
    release: str | None = None,
    cutoff: int | None = None,
) -> DataFrame:
    """Reconcile source and release row counts, and break down the differences by reason.

    ``cutoff`` defaults to the one stored with ``release``. If no release is given, one is
    published first, using ``cutoff`` if set.
    """
    sources = as_sources(spark, source)
    release = release or _publish_trial_release(sources, list(PUBLISHED_TABLES), cutoff)
    if cutoff is None:
        cutoff = (read_release_limits(qualify_path(spark, release)) or {}).get("cutoff")
    expected = {
        table: _count_unpublished_rows(sources, table, cutoff)
        for table in PUBLISHED_TABLES
    }
    published = {
        table: read_table(spark, release, table).agg(count("*").alias("published_rows"))
        for table in PUBLISHED_TABLES
    }
    reason_cols = ("orphan_rows", "after_cutoff", "duplicate_rows")
    delta = col("source_rows") - col("published_rows")
    is_explained = delta == sum(map(col, reason_cols))
    status = when(delta == 0, "PASS").when(is_explained, "EXPLAINED").otherwise("FAIL")
    return (
        union_with_label("table_name", expected)
        .join(union_with_label("table_name", published), "table_name")
        .withColumns({"delta": delta, "status": status})
        .select(
            "table_name",
            "source_rows",
            "published_rows",
            "delta",
            *reason_cols,
            "status",
        )
    )


def audit_series(
    spark: SparkSession,
    source: SourceLike,
    release: str | None = None,
    cutoff: int | None = None,
    spot_offset: int = 100,
    spot_count: int = 5,
) -> DataFrame:
    """Compare each instrument's candle series between the source and a release.

    ``spot_check`` flags a few typical markets with long histories for manual review. Without a
    ``release`` folder, the candles are first published up to the cutoff.
    """
    sources = as_sources(spark, source)
    release = release or _publish_trial_release(sources, ["candles_1d"], cutoff)
    profile = struct(
        count("*").alias("bars"),
        epoch_to_date(F.min("observed_at")).alias("first_date"),
        epoch_to_date(F.max("observed_at")).alias("last_date"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    source_profiles = (
        filter_daily_bars(sources["price_bars"])
        .groupBy("instrument_id")
        .agg(profile.alias("source"))
        .join(views.get_instruments(sources), "instrument_id")
    )
    published = read_table(spark, release, "candles_1d")
    release_profiles = published.groupBy("instrument_id").agg(
        profile.alias("published")
    )
    spot_check_markets = (
        source_profiles.groupBy("market_id")
        .agg(F.sum("source.bars").alias("market_bars"))
        .orderBy(desc("market_bars"), "market_id")
        .offset(spot_offset)
        .limit(spot_count)
    )
    joined = source_profiles.join(release_profiles, "instrument_id", "left")
    return joined.join(spot_check_markets, "market_id", "left").select(
        "instrument_id",
        "market_id",
        col("source.bars").alias("source_bars"),
        coalesce("published.bars", lit(0)).alias("published_bars"),
        *[
            f"source.{name}"
            for name in ("first_date", "last_date", "min_close", "max_close")
        ],
        col("source").eqNullSafe(col("published")).alias("matches"),
        col("market_bars").isNotNull().alias("spot_check"),
    )
