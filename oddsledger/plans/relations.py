"""Find related markets by shared identifiers or correlated price changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from oddsledger.operators.components import connected_components
from oddsledger.operators.markets import compute_daily_changes
from oddsledger.operators.relational import filter_by_keys
from oddsledger.operators.similarity import (
    build_correlation_edges,
    correlate_within_groups,
    find_correlated_pairs_lsh,
    build_monthly_vectors,
)
from oddsledger.plans import views
from oddsledger.session import checkpoint
from oddsledger.sources.tables import SourceLike, as_sources


def linked_market_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group markets that share provider identifiers, directly or transitively."""
    sources = as_sources(spark, source)
    id_columns = ["external_id_kind", "external_id_value"]
    markets_df = sources["prediction_markets"].select("market_id")
    ids_df = filter_by_keys(sources["provider_market_ids"], markets_df, "market_id")
    # Link each market to the lowest market_id with the same identifier to avoid building all pairs.
    hubs_df = (
        ids_df.groupBy(*id_columns)
        .agg(F.min("market_id").alias("hub"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    return connected_components(
        markets_df, ids_df.join(hubs_df, id_columns).select("market_id", "hub")
    )


def event_market_correlation(
    spark: SparkSession, source: SourceLike, min_days: int = 20
) -> DataFrame:
    """Compute the correlation of daily YES price changes between binary markets of the same event.

    A pair needs changes on at least ``min_days`` overlapping days. Its correlation is undefined if
    either series is constant.
    """
    sources = as_sources(spark, source)
    instruments_df = views.get_yes_instruments(sources)
    events_df = (
        sources["provider_market_ids"]
        .filter("external_id_kind = 'event_id'")
        .selectExpr("market_id", "external_id_value AS group")
        .distinct()
        .join(instruments_df, "market_id")
        .drop("market_id")
    )
    changes_df = compute_daily_changes(views.get_candles(sources, instruments_df))
    pairs_df = correlate_within_groups(changes_df, events_df, min_days)
    return pairs_df.withColumn("correlation", F.round("correlation", 10))


def approx_correlated_markets(
    spark: SparkSession, source: SourceLike, threshold: float = 0.9, min_moves: int = 15
) -> DataFrame:
    """Use LSH to find pairs of binary markets whose price changes are correlated within a month."""
    changes_df = compute_daily_changes(views.get_yes_candles(as_sources(spark, source)))
    return find_correlated_pairs_lsh(
        build_monthly_vectors(changes_df, min_moves), threshold
    )


def correlated_market_clusters(
    spark: SparkSession,
    source: SourceLike,
    threshold: float = 0.9,
    min_moves: int = 15,
    miss_probability: float = 0.0,
) -> DataFrame:
    """Cluster each category's markets into connected components of strongly correlated pairs.

    The result is exact unless ``miss_probability`` is nonzero; see ``build_correlation_edges``.
    """
    sources = as_sources(spark, source)
    categories_df = sources["prediction_markets"].select("market_id", "category")
    changes_df = compute_daily_changes(views.get_yes_candles(sources))
    vectors_df = checkpoint(
        build_monthly_vectors(changes_df, min_moves).join(categories_df, "market_id")
    )
    edges_df = build_correlation_edges(
        vectors_df, ["category", "period"], threshold, miss_probability
    )
    clusters_df = connected_components(
        vectors_df.select("market_id").distinct(), edges_df
    )
    return clusters_df.toDF("market_id", "cluster_id", "cluster_size")
