"""Lazy views of the source tables, shared by several jobs.

Price bars are by far the largest table, so jobs filter and enrich the instruments first and then
join the bars once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from oddsledger.functions.labels import category_name
from oddsledger.operators.markets import (
    filter_binary_markets,
    get_binary_resolutions,
    filter_by_side,
)
from oddsledger.operators.normalize import (
    attach_winner_label,
    filter_daily_bars,
    get_first_resolution,
)
from oddsledger.operators.relational import filter_by_keys
from oddsledger.schemas import PUBLISHED_TABLES
from oddsledger.sources.tables import Sources


def get_candidate_rows(sources: Sources, table: str) -> DataFrame:
    """Return a published table's candidate source rows, including bars of unknown instruments."""
    source_df = sources[PUBLISHED_TABLES[table].origin]
    return filter_daily_bars(source_df) if table == "candles_1d" else source_df


def get_source_rows(sources: Sources, table: str) -> DataFrame:
    """Return the source rows eligible for a published table, before cutoff or deduplication."""
    candidates_df = get_candidate_rows(sources, table)
    if table == "candles_1d":
        return filter_by_keys(
            candidates_df, sources["prediction_outcomes"], "instrument_id"
        )
    return candidates_df


def get_instruments(sources: Sources) -> DataFrame:
    """Return the instrument ID and market ID of each catalogued instrument."""
    return sources["prediction_outcomes"].select("instrument_id", "market_id")


def get_yes_instruments(sources: Sources) -> DataFrame:
    """Return the YES instruments of binary markets."""
    yes_outcomes_df = filter_by_side(sources["prediction_outcomes"], "label")
    binary_yes_df = filter_by_keys(
        yes_outcomes_df,
        filter_binary_markets(sources["prediction_markets"]),
        "market_id",
    )
    return binary_yes_df.select("instrument_id", "market_id")


def get_candles(sources: Sources, instruments_df: DataFrame | None = None) -> DataFrame:
    """Join the daily bars to ``instruments_df``, or to all catalogued instruments by default."""
    selected_df = get_instruments(sources) if instruments_df is None else instruments_df
    return filter_daily_bars(sources["price_bars"]).join(selected_df, "instrument_id")


def get_yes_candles(sources: Sources, markets_df: DataFrame | None = None) -> DataFrame:
    """Return the daily bars of ``get_yes_instruments``, joined by market to any ``markets_df``."""
    yes_df = get_yes_instruments(sources)
    return get_candles(
        sources, yes_df if markets_df is None else yes_df.join(markets_df, "market_id")
    )


def get_market_categories(sources: Sources) -> DataFrame:
    """Return each market's category, using a default label where it is missing."""
    category = category_name(col("category")).alias("category")
    return sources["prediction_markets"].select("market_id", category)


def get_settlement_times(sources: Sources) -> DataFrame:
    """Return the earliest resolution time of each resolved market."""
    by_market = sources["resolutions"].groupBy("market_id")
    return by_market.agg(F.min("resolved_at").alias("resolved_at"))


def get_binary_results(sources: Sources) -> DataFrame:
    """Return all binary market resolutions that have a labelled winner, with ``yes_won``."""
    labelled_df = attach_winner_label(
        sources["resolutions"], sources["prediction_outcomes"]
    )
    return get_binary_resolutions(sources["prediction_markets"], labelled_df)


def get_first_binary_results(sources: Sources) -> DataFrame:
    """Return each binary market's first resolution, with ``yes_won``, if its winner has a label."""
    first_resolutions_df = get_first_resolution(
        sources["resolutions"], "winning_outcome_instrument_id", "released_at"
    )
    labelled_df = attach_winner_label(
        first_resolutions_df, sources["prediction_outcomes"]
    )
    return get_binary_resolutions(sources["prediction_markets"], labelled_df)
