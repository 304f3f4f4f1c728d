"""Build the five published tables from the normalized sources.

Builders take external IDs in the format returned by ``build_external_id_map`` and add a ``period``
column. Bars and trades are enriched in a single join. There are no broadcast hints: every dimension
grows with the number of markets, so Spark picks the join strategy by size and splits skewed keys
when it has to shuffle. For facts partitioned by a ``BalancedPartitioner``, pass its ``join`` method
so that they are not shuffled again.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    create_map,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from oddsledger.config import ReleaseConfig
from oddsledger.functions.dates import (
    UNKNOWN_PERIOD,
    epoch_to_iso,
    month_of_epoch,
    month_of_iso,
)
from oddsledger.functions.json_text import encode_json
from oddsledger.functions.labels import is_synthetic_mark, market_status
from oddsledger.operators.placement import TASK_COLUMN
from oddsledger.operators.relational import join_all
from oddsledger.schemas import (
    NESTED_TYPES,
    OUTCOME_FIELDS,
    PUBLISHED_TABLES,
    PUBLISHED_DAILY_PERIOD,
    RESOLUTION_FIELDS,
    SOURCE_DAILY_PERIOD,
)

Join = Callable[[DataFrame, Sequence[DataFrame], str, str], DataFrame]


def plain_join(
    facts: DataFrame, lookups: Sequence[DataFrame], on: str, how: str
) -> DataFrame:
    """Inner or left join facts to all lookups, merging the lookups first to join the facts once."""
    return facts.join(join_all(lookups, on, "full" if how == "left" else how), on, how)


def build_license_struct(config: ReleaseConfig) -> Column:
    return struct(
        *[lit(value).alias(name) for name, value in asdict(config.license).items()]
    )


def add_provenance(df: DataFrame, config: ReleaseConfig) -> DataFrame:
    """Add the ``venue`` and ``license`` columns and set ``derived`` to false."""
    return df.withColumns(
        {
            "venue": lit(config.venue),
            "license": build_license_struct(config),
            "derived": lit(False),
        }
    )


def flag_derived_trades(trades: DataFrame, config: ReleaseConfig) -> DataFrame:
    """Flag synthetic marks as ``derived`` and set their ``derivation_method``."""
    is_synthetic = is_synthetic_mark(col("external_trade_id"), config.mark_prefix)
    return trades.withColumns(
        {
            "derived": is_synthetic,
            "derivation_method": when(is_synthetic, config.derivation_method),
        }
    )


def filter_daily_bars(bars: DataFrame) -> DataFrame:
    daily_bars = bars.filter(col("bar_period") == SOURCE_DAILY_PERIOD)
    return daily_bars.withColumn("bar_period", lit(PUBLISHED_DAILY_PERIOD))


def build_external_id_map(ids: DataFrame, key: str) -> DataFrame:
    """Build one map per ``key`` from external ID kind to its maximum value, sorted by kind."""
    # Repartition by key so that both aggregations and the downstream join share one shuffle.
    grouped = ids.repartition(key).groupBy(key, "external_id_kind")
    max_values = grouped.agg(F.max("external_id_value").alias("value"))
    entries = sort_array(collect_list(struct("external_id_kind", "value")))
    return max_values.groupBy(key).agg(map_from_entries(entries).alias("external_ids"))


def attach_external_ids(
    df: DataFrame,
    id_maps: DataFrame,
    key: str,
    join: Join = plain_join,
    extra_lookups: Sequence[DataFrame] = (),
) -> DataFrame:
    """Left join ``external_ids`` (a map or JSON string) on ``key``, defaulting to an empty map.

    ``extra_lookups`` are included in the same join. A key may be missing from any of the lookups.
    """
    is_json = dict(id_maps.dtypes)["external_ids"] == "string"
    empty_map = (
        lit("{}") if is_json else create_map().cast(NESTED_TYPES["external_ids"])
    )
    joined = join(df, [*extra_lookups, id_maps], key, "left")
    return joined.withColumn("external_ids", coalesce("external_ids", empty_map))


def collect_outcomes(outcomes: DataFrame) -> DataFrame:
    """Collect each market's outcomes into an array ordered by ``sort_order``, nulls last."""
    sort_struct = struct(
        col("sort_order").isNull().alias("unplaced"),
        "sort_order",
        struct(*OUTCOME_FIELDS).alias("outcome"),
    )
    sorted_outcomes = sort_array(collect_list(sort_struct))["outcome"]
    return outcomes.groupBy("market_id").agg(sorted_outcomes.alias("outcomes"))


def get_first_resolution(resolutions: DataFrame, *columns: str) -> DataFrame:
    """Return each market's earliest resolution with ``columns``, breaking ties by lowest ID."""
    fields = dict.fromkeys(["resolved_at", "resolution_id", *columns])
    earliest = resolutions.groupBy("market_id").agg(
        F.min(struct(*fields)).alias("earliest")
    )
    return earliest.select("market_id", "earliest.*")


def attach_outcomes_and_resolution(
    markets: DataFrame, outcomes: DataFrame, resolutions: DataFrame
) -> DataFrame:
    """Nest each market's outcomes (possibly empty) and first resolution, with ISO timestamps."""
    time_columns = PUBLISHED_TABLES["resolutions"].times
    first_resolutions = (
        get_first_resolution(resolutions, *RESOLUTION_FIELDS)
        .withColumns({name: epoch_to_iso(col(name)) for name in time_columns})
        .select("market_id", struct(*RESOLUTION_FIELDS).alias("resolution"))
    )
    return (
        markets.join(collect_outcomes(outcomes), "market_id", "left")
        .join(first_resolutions, "market_id", "left")
        .withColumn(
            "outcomes", coalesce("outcomes", array().cast(NESTED_TYPES["outcomes"]))
        )
    )


def attach_market_period(outcomes: DataFrame, markets: DataFrame) -> DataFrame:
    """Set ``period`` to the market's creation month, since outcomes have no timestamp."""
    market_periods = markets.select(
        "market_id", month_of_iso(col("created_at")).alias("period")
    )
    return outcomes.join(market_periods, "market_id", "left").fillna(
        {"period": UNKNOWN_PERIOD}
    )


def _build_instrument_lookup(outcomes: DataFrame) -> DataFrame:
    lookup = outcomes.drop("payoff_on_resolve", "sort_order")
    return lookup.withColumnRenamed("label", "outcome_label")


def enrich_bars(
    bars: DataFrame, outcomes: DataFrame, join: Join = plain_join
) -> DataFrame:
    """Add the market and outcome label. Unmatched bars are dropped as non-prediction-market data."""
    return join(bars, [_build_instrument_lookup(outcomes)], "instrument_id", "inner")


def enrich_trades(trades: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add the market and outcome label. Trades of unknown instruments are kept with nulls."""
    return trades.join(_build_instrument_lookup(outcomes), "instrument_id", "left")


def attach_winner_label(resolutions: DataFrame, outcomes: DataFrame) -> DataFrame:
    winner_labels = outcomes.selectExpr(
        "instrument_id AS winning_outcome_instrument_id",
        "label AS winning_outcome_label",
    )
    return resolutions.join(winner_labels, "winning_outcome_instrument_id", "left")


def _get_partition_columns(df: DataFrame) -> list[str]:
    return ["period", TASK_COLUMN] if TASK_COLUMN in df.columns else ["period"]


def _select_record_columns(df: DataFrame, table: str) -> DataFrame:
    spec = PUBLISHED_TABLES[table]
    if "period" not in df.columns:
        df = df.withColumn("period", month_of_epoch(col(spec.event_time)))
    return df.selectExpr(*spec.columns, *_get_partition_columns(df))


def build_markets(
    markets: DataFrame,
    outcomes: DataFrame,
    resolutions: DataFrame,
    market_ids: DataFrame,
    config: ReleaseConfig,
) -> DataFrame:
    """Build one record per market with its status, external IDs, outcomes and first resolution."""
    nested = attach_outcomes_and_resolution(markets, outcomes, resolutions)
    planned_at = col("resolves_at_planned")
    enriched = attach_external_ids(nested, market_ids, "market_id").withColumns(
        {
            "status": market_status(col("resolution")),
            "resolves_at_planned": when(planned_at != 0, epoch_to_iso(planned_at)),
            "period": month_of_iso(col("created_at")),
        }
    )
    return _select_record_columns(add_provenance(enriched, config), "markets")


def build_outcomes(
    outcomes: DataFrame, markets: DataFrame, config: ReleaseConfig
) -> DataFrame:
    """Build one record per instrument, including those whose market is unknown."""
    return _select_record_columns(
        add_provenance(attach_market_period(outcomes, markets), config), "outcomes"
    )


def build_candles(
    bars: DataFrame,
    outcomes: DataFrame,
    instrument_ids: DataFrame,
    config: ReleaseConfig,
    join: Join = plain_join,
) -> DataFrame:
    """Build candles from the daily bars of known instruments, without merging or correcting bars."""
    outcomes_with_ids = attach_external_ids(outcomes, instrument_ids, "instrument_id")
    candles = add_provenance(
        enrich_bars(filter_daily_bars(bars), outcomes_with_ids, join), config
    )
    null_string = lit(None).cast("string")
    return _select_record_columns(
        candles.withColumn("derivation_method", null_string), "candles_1d"
    )


def build_resolutions(
    resolutions: DataFrame,
    outcomes: DataFrame,
    market_ids: DataFrame,
    config: ReleaseConfig,
) -> DataFrame:
    """Build one record per resolution with the winning label and the market's external IDs."""
    labelled = attach_winner_label(resolutions, outcomes)
    enriched = attach_external_ids(labelled, market_ids, "market_id")
    return _select_record_columns(add_provenance(enriched, config), "resolutions")


def build_trades(
    trades: DataFrame,
    outcomes: DataFrame,
    instrument_ids: DataFrame,
    config: ReleaseConfig,
    join: Join = plain_join,
) -> DataFrame:
    """Build one enriched record per input trade, flagging synthetic marks."""
    # Instruments missing from the outcomes table still get their external IDs.
    lookups = [_build_instrument_lookup(outcomes)]
    enriched = attach_external_ids(
        trades, instrument_ids, "instrument_id", join, lookups
    )
    return _select_record_columns(
        flag_derived_trades(add_provenance(enriched, config), config), "trades"
    )


def conform_schema(records: DataFrame, table: str) -> DataFrame:
    """Cast a builder's output to the published schema, encoding nested columns as JSON strings."""
    spec = PUBLISHED_TABLES[table]
    dtypes = dict(records.dtypes)
    nested_columns = [name for name in spec.json_columns if dtypes[name] != "string"]
    encoded = records.withColumns(
        {name: encode_json(col(name)) for name in nested_columns}
    )
    cast_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in spec.columns.items()
    ]
    return encoded.selectExpr(*cast_exprs, *_get_partition_columns(records))
