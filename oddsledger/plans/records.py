"""Build and write the records of the five published tables, for exports and releases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from oddsledger.config import ReleaseConfig
from oddsledger.functions.json_text import encode_json
from oddsledger.operators import normalize
from oddsledger.operators.placement import BalancedPartitioner
from oddsledger.operators.secrets import fail_on_secret_leak, reporting_leaks
from oddsledger.operators.trades import (
    partition_and_deduplicate_trades,
    dedupe_trades,
    event_key,
    with_period,
)
from oddsledger.schemas import PUBLISHED_TABLES, SOURCE_DAILY_PERIOD
from oddsledger.session import materialize
from oddsledger.sources.monthly import (
    MonthlyTable,
    MonthStatus,
    DataFrameOrFactory,
    repartition_by_month,
    read_table,
)
from oddsledger.sources.tables import Sources


def build_records(
    sources: Sources,
    table: str,
    source_df: DataFrame,
    config: ReleaseConfig,
    as_stored: bool = False,
    join: normalize.Join = normalize.plain_join,
) -> DataFrame:
    """Transform ``source_df`` into the records of a published table, with a ``period`` column.

    Nested values keep their native types, or are JSON-encoded if ``as_stored`` is set. Bars and
    trades are joined to their lookup tables with the ``join`` function.
    """

    def build_id_map(source_table: str, key_column: str) -> DataFrame:
        id_map_df = normalize.build_external_id_map(sources[source_table], key_column)
        # Encode before the join, so it runs once per instrument instead of once per bar or trade.
        ids_json = encode_json(col("external_ids"))
        return (
            id_map_df.withColumn("external_ids", ids_json) if as_stored else id_map_df
        )

    outcomes_df = sources["prediction_outcomes"]
    if table == "outcomes":
        records_df = normalize.build_outcomes(
            source_df, sources["prediction_markets"], config
        )
    elif table == "markets":
        ids_df = build_id_map("provider_market_ids", "market_id")
        records_df = normalize.build_markets(
            source_df, outcomes_df, sources["resolutions"], ids_df, config
        )
    elif table == "resolutions":
        ids_df = build_id_map("provider_market_ids", "market_id")
        records_df = normalize.build_resolutions(source_df, outcomes_df, ids_df, config)
    else:
        build_fn = (
            normalize.build_trades if table == "trades" else normalize.build_candles
        )
        ids_df = build_id_map("provider_instrument_ids", "instrument_id")
        records_df = build_fn(source_df, outcomes_df, ids_df, config, join)
    return normalize.conform_schema(records_df, table) if as_stored else records_df


def _build_partitioner(
    sources: Sources, table: str, source_df: DataFrame
) -> BalancedPartitioner | None:
    """Return a partitioner for bars or trades if the source can be counted up front, else None."""
    if not sources.repeatable or table not in ("candles_1d", "trades"):
        return None
    if table == "trades":
        return BalancedPartitioner(with_period(source_df), "instrument_id", event_key())
    daily_bars_df = source_df.filter(col("bar_period") == SOURCE_DAILY_PERIOD)
    return BalancedPartitioner(
        with_period(daily_bars_df), "instrument_id", col("price_bar_id")
    )


def export_records(
    sources: Sources, table: str, config: ReleaseConfig, placed: bool = False
) -> DataFrame:
    """Return all records of a table, with native nested types and no deduplication.

    Set ``placed`` when passing the result directly to ``write_records``; see ``release_records``.
    """
    source_df = sources[PUBLISHED_TABLES[table].origin]
    if placed and (partitioner := _build_partitioner(sources, table, source_df)):
        partitioned_df = partitioner.deal(partitioner.assigned)
        return build_records(
            sources, table, partitioned_df, config, join=partitioner.join
        )
    return build_records(sources, table, source_df, config)


def release_records(
    sources: Sources,
    table: str,
    config: ReleaseConfig,
    cutoff: int | None = None,
    received_by: int | None = None,
    placed: bool = False,
) -> DataFrame:
    """Return a table's records in the release schema, with trades deduplicated by event and month.

    If given, ``cutoff`` and ``received_by`` are inclusive upper bounds on a fact's event time and
    arrival time. Markets and outcomes are not filtered. Set ``placed`` when passing the result
    directly to ``write_records``: bars and trades from a repeatable source are then counted eagerly
    and pre-partitioned for the write, so they are shuffled only once.
    """
    spec = PUBLISHED_TABLES[table]
    source_df = sources[spec.origin]
    if spec.times and cutoff is not None:
        source_df = source_df.filter(col(spec.event_time) <= cutoff)
    if spec.times and received_by is not None:
        source_df = source_df.filter(col("received_at") <= received_by)
    if placed and (partitioner := _build_partitioner(sources, table, source_df)):
        is_trades = table == "trades"
        partitioned_df = (
            partition_and_deduplicate_trades(partitioner)
            if is_trades
            else partitioner.deal(partitioner.assigned)
        )
        return build_records(
            sources,
            table,
            partitioned_df,
            config,
            as_stored=True,
            join=partitioner.join,
        )
    deduped_df = (
        dedupe_trades(with_period(source_df)) if table == "trades" else source_df
    )
    return build_records(sources, table, deduped_df, config, as_stored=True)


def continued_records(
    sources: Sources, table: str, config: ReleaseConfig, release: str, received_by: int
) -> DataFrame:
    """Build a fact table's ``release_records`` incrementally from an existing ``release``.

    The release must hold the facts that arrived up to ``received_by``. A later arrival never
    replaces an earlier one, so its rows are reused unchanged and only new arrivals are built. The
    result is partitioned by month.
    """
    published_df = read_table(sources.spark, release, table)
    received_at = col("received_at")
    late_df = sources[PUBLISHED_TABLES[table].origin].filter(
        received_at.isNull() | (received_at > received_by)
    )
    if table == "trades":
        late_df = dedupe_trades(
            _exclude_published_trades(with_period(late_df), published_df)
        )
    new_records_df = build_records(sources, table, late_df, config, as_stored=True)
    return published_df.unionByName(repartition_by_month(new_records_df))


def _exclude_published_trades(
    trades_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Drop trades whose event key has already been published in the same month."""
    join_key = struct(event_key(), "period")
    key_hash = xxhash64(event_key(), "period")
    # The hashes are small enough to broadcast, which keeps most published rows out of the shuffle.
    hashes_df = materialize(trades_df.select(key_hash.alias("_digest")).distinct())
    candidates_df = published_df.join(
        hashes_df, key_hash == col("_digest"), "left_semi"
    )
    return trades_df.join(
        candidates_df.select(join_key.alias("_event")),
        join_key == col("_event"),
        "left_anti",
    )


def write_records(
    records: DataFrameOrFactory,
    table: str,
    target: MonthlyTable,
    config: ReleaseConfig,
    resume: bool = True,
) -> list[MonthStatus]:
    """Write a table's records, partitioned by month, in a single pass.

    Raises ``CredentialLeakError`` and writes nothing if a credential is found. With ``resume``,
    facts in months that are already complete are filtered out on read.
    """
    spec = PUBLISHED_TABLES[table]
    license_struct = normalize.build_license_struct(config)
    constant_columns = {
        "license": (
            license_struct
            if target.file_format == "json"
            else encode_json(license_struct)
        )
    }

    def build_checked_records() -> DataFrame:
        records_df = records() if callable(records) else records
        return fail_on_secret_leak(records_df, config.credential_fragment)

    with reporting_leaks(table):
        return target.write(
            build_checked_records,
            resume,
            constant_columns,
            spec.event_time if spec.times else None,
        )
