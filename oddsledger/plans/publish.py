"""Publish source tables as releases of checksummed Parquet files, partitioned by month."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    when,
)

from oddsledger.config import DEFAULT_CONFIG, ReleaseConfig
from oddsledger.operators.manifests import release_snapshots
from oddsledger.operators.trades import (
    arrival_rank,
    dedupe_trades,
    event_key,
    with_period,
)
from oddsledger.plans.export import select_display_columns
from oddsledger.plans.manifests import ALL, EMPTY_RELEASE, store_manifests
from oddsledger.plans.records import (
    build_records,
    continued_records,
    release_records,
    write_records,
)
from oddsledger.schemas import FACT_TABLES, PUBLISHED_TABLES, SOURCE_TABLES
from oddsledger.session import (
    checkpoint,
    empty_table,
    run_in_parallel,
    new_scratch_folder,
    create_metadata_df,
)
from oddsledger.sources import storage
from oddsledger.sources.file_tree import data_files, build_file_inventory, list_tree
from oddsledger.sources.layout import is_plain_release
from oddsledger.sources.merged_table import MergedTable
from oddsledger.sources.monthly import (
    MonthlyTable,
    PrepartitionedTable,
    DataFrameOrFactory,
    repartition_by_month,
    read_table,
)
from oddsledger.sources.tables import SourceLike, as_sources

RELEASE_FILE = "_release.json"
LIMITS_FILE = "_limits.json"
# Lists a table's monthly partitions; written only after all of them are complete.
MONTHS_FILE = "_months.json"

_RELEASE_REPORT_SCHEMA = """table_name string, period string, row_count bigint, partition_count bigint,
    snapshot_id string"""


def write_parquet_monthly(
    spark: SparkSession,
    tables: Mapping[str, DataFrameOrFactory],
    release: str,
    config: ReleaseConfig = DEFAULT_CONFIG,
    plain: bool = False,
    table_type: type[MonthlyTable] = MonthlyTable,
    once: bool = False,
) -> DataFrame:
    """Write ``release_records`` to a release folder, and return each month's validated row count.

    Each table is written in one pass, and a leaked credential aborts the write. Months completed by
    an earlier run are skipped. With ``once``, completed tables are skipped without evaluating their
    input. Partitions use ``YYYY/MM`` folders if ``plain`` is set or the release already uses them.
    """
    plain = plain or is_plain_release(storage.qualify_path(spark, release))

    def write_table(table: str) -> list[tuple]:
        target = table_type.parquet(spark, release, table, plain)
        months_path = f"{target.folder}/{MONTHS_FILE}"
        stored_counts = storage.read_json(months_path) if once else None
        if (
            stored_counts is not None
            and stored_counts.items() <= target.completed().items()
        ):
            return [(table, *month) for month in stored_counts.items()]
        statuses = write_records(tables[table], table, target, config)
        month_counts = {status.period: status.rows for status in statuses}
        if once:
            storage.write_json(months_path, month_counts)
        return [(table, *month) for month in month_counts.items()]

    counts = [
        row for rows in run_in_parallel(spark, write_table, tables) for row in rows
    ]
    return create_metadata_df(
        spark, counts, "table_name string, period string, row_count bigint"
    )


def build_release(
    spark: SparkSession,
    tables: Mapping[str, DataFrameOrFactory],
    out: str,
    config: ReleaseConfig = DEFAULT_CONFIG,
    limits: Mapping[str, int | None] | None = None,
    plain: bool = False,
    table_type: type[MonthlyTable] = MonthlyTable,
) -> DataFrame:
    """Write tables to ``out/VENUE``, then their manifests, and finally the release id file.

    Returns the row count, partition count and content hash of each month, each table and the
    release. A resumed run rereads only the tables that were not staged. A release with an id is
    final: a rerun adds nothing and only revalidates its files. The ``limits`` used to filter the
    tables are stored first, and a rerun with different limits is rejected.
    """
    release = storage.qualify_path(spark, f"{out}/{config.venue}")
    _write_or_verify_limits(release, limits or {})
    if is_final := storage.exists(f"{release}/{RELEASE_FILE}"):
        logging.getLogger(__name__).warning(
            "%s is final; its source is not read", release
        )
        schemas = {
            table: PUBLISHED_TABLES[table].columns | {"period": "string"}
            for table in tables
        }
        tables = {
            table: empty_table(spark, schema) for table, schema in schemas.items()
        }
    written_counts = write_parquet_monthly(
        spark, tables, release, config, plain, table_type, once=not is_final
    )
    files = data_files(list_tree(spark, out, config.venue))
    inventory = checkpoint(build_file_inventory(files, decode_pages=False))
    manifests = store_manifests(inventory, out, config, replace=False)
    _validate_manifests(manifests, inventory, written_counts)
    totals = _compute_release_totals(inventory)
    _write_or_verify_summary(f"{release}/{RELEASE_FILE}", totals[ALL])

    summary_rows = [
        (
            scope,
            ALL,
            stats["total_rows"],
            stats["partition_count"],
            stats["snapshot_id"],
        )
        for scope, stats in totals.items()
    ]
    per_month = manifests.select(
        "table_name", "period", "total_row_count", lit(1), "snapshot_id"
    )
    return create_metadata_df(spark, summary_rows, _RELEASE_REPORT_SCHEMA).union(
        per_month
    )


def release_id(spark: SparkSession, release: str) -> str | None:
    """Return the release's content hash, or None if it has not been finalized."""
    summary = storage.read_json(
        storage.qualify_path(spark, f"{release}/{RELEASE_FILE}")
    )
    return summary and summary["snapshot_id"]


def read_release_limits(release: str) -> dict[str, int] | None:
    """Read a release's stored limits, such as ``cutoff``, or None if it has no limits file."""
    return storage.read_json(f"{release}/{LIMITS_FILE}")


def _write_or_verify_limits(release: str, limits: Mapping[str, int | None]) -> None:
    requested = {name: value for name, value in limits.items() if value is not None}
    if (stored := read_release_limits(release)) is None:
        storage.write_json(f"{release}/{LIMITS_FILE}", requested)
    elif stored != requested:
        raise ValueError(
            f"{release} was begun with the limits {stored}, not {requested}"
        )


def _write_or_verify_summary(path: str, summary: dict) -> None:
    if (stored := storage.read_json(path)) is None:
        storage.write_json(path, summary)
    elif stored != summary:
        raise OSError(f"{path}: the files no longer give this release id")


def _compute_release_totals(inventory: DataFrame) -> dict[str, dict]:
    """Compute the content hash and counts for each table and for the whole release."""
    scopes = inventory.withColumn("covers", explode(array("table_name", lit(ALL))))
    snapshots = [
        row.asDict() for row in release_snapshots(scopes, col("covers")).collect()
    ]
    return {ALL: EMPTY_RELEASE} | {
        snapshot.pop("scope"): snapshot for snapshot in snapshots
    }


def _validate_manifests(
    manifests: DataFrame, inventory: DataFrame, written_counts: DataFrame
) -> None:
    """Raise unless the stored manifests match the file checksums and the written row counts."""
    join_keys = ["table_name", "period"]
    hashes = inventory.groupBy(*join_keys).agg(
        sort_array(collect_list("sha256")).alias("hashes")
    )
    is_match = (col("total_row_count") == col("row_count")) & (
        sort_array("files.sha256") == col("hashes")
    )
    joined = written_counts.join(manifests, join_keys, "full").join(
        hashes, join_keys, "full"
    )
    if (
        mismatch := joined.filter(~coalesce(is_match, lit(False)))
        .select(*join_keys)
        .first()
    ):
        raise OSError(
            f"{mismatch.table_name} {mismatch.period}: the files differ from what was written"
        )


def publish_release(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    cutoff: int | None = None,
    config: ReleaseConfig = DEFAULT_CONFIG,
    plain: bool = False,
    table_type: type[MonthlyTable] = MonthlyTable,
) -> DataFrame:
    """Build a complete release. Rerun it to resume after an interruption.

    All facts are published, except those with an event time after ``cutoff``, if given. ``plain``
    selects ``YYYY/MM`` folders, and ``table_type`` can be a subclass with custom partition storage.
    """
    sources = as_sources(spark, source)
    tables = {
        name: partial(release_records, sources, name, config, cutoff, placed=True)
        for name in PUBLISHED_TABLES
    }
    out = out or new_scratch_folder(spark, "release")
    return build_release(
        spark, tables, out, config, {"cutoff": cutoff}, plain, table_type
    )


def publish_trades(
    spark: SparkSession,
    source: SourceLike,
    release: str | None = None,
    config: ReleaseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Deduplicate source trades, write them as monthly Parquet partitions, and read them back."""
    release = release or new_scratch_folder(spark, "release")
    trades = partial(
        release_records, as_sources(spark, source), "trades", config, placed=True
    )
    write_parquet_monthly(spark, {"trades": trades}, release, config)
    return select_display_columns(
        read_table(spark, release, "trades"), "trade_id", "period"
    )


def publish_next_release(
    spark: SparkSession,
    source: SourceLike,
    cutoff: int,
    first_out: str | None = None,
    second_out: str | None = None,
    config: ReleaseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the facts received by the cutoff, then all facts, and report each month's change.

    Releases are immutable: a late-arriving row goes to its event month in the second release only.
    If this call creates the first release, the second is built incrementally from it. An existing
    first release may come from different sources, so the second is then built in full.
    """
    sources = as_sources(spark, source)
    first_out = first_out or new_scratch_folder(spark, "release")
    second_out = second_out or new_scratch_folder(spark, "release")
    first_release = storage.qualify_path(spark, f"{first_out}/{config.venue}")

    def publish(
        out: str,
        received_by: int | None,
        records_fn: Callable,
        table_type: type[MonthlyTable],
    ) -> DataFrame:
        tables = {
            table: partial(records_fn, sources, table, config) for table in FACT_TABLES
        }
        limits = {"received_by": received_by}
        report = build_release(
            spark, tables, out, config, limits, table_type=table_type
        )
        return report.filter(col("period") != ALL).select(
            "table_name", "period", "row_count"
        )

    build_full = partial(release_records, placed=True)
    if storage.exists(first_release):
        second_args = build_full, MonthlyTable
    else:
        build_incremental = partial(
            continued_records, release=first_release, received_by=cutoff
        )
        second_args = build_incremental, PrepartitionedTable
    first = publish(
        first_out, cutoff, partial(build_full, received_by=cutoff), MonthlyTable
    )
    first = first.withColumnRenamed("row_count", "first_rows")
    second = publish(second_out, None, *second_args).withColumnRenamed(
        "row_count", "second_rows"
    )
    change = (
        when(col("first_rows") == 0, "new")
        .when(col("first_rows") == col("second_rows"), "same")
        .otherwise("grown")
    )
    return (
        second.join(first, ["table_name", "period"], "left")
        .fillna({"first_rows": 0})
        .select(
            "table_name", "period", "first_rows", "second_rows", change.alias("change")
        )
    )


def open_trade_store(spark: SparkSession, folder: str) -> MergedTable:
    """Open a monthly trade table that is deduplicated by event key across all partitions."""
    columns = {"event_key": "string"} | SOURCE_TABLES["trades"] | {"period": "string"}
    dedupe_fn = partial(dedupe_trades, scope="global")
    return MergedTable(
        spark,
        folder,
        columns,
        ["event_key"],
        dedupe_fn,
        filtered=True,
        alike="instrument_id",
    )


def merge_trades(store: MergedTable, batch: DataFrame) -> None:
    """Upsert source trades into a trade store. Batches may arrive out of order or be replayed."""
    keyed = with_period(batch).withColumn("event_key", event_key())
    store.keep_best(keyed, arrival_rank())


def release_stored_trades(
    store: MergedTable,
    out: str,
    catalog: SourceLike | None = None,
    config: ReleaseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish a stored trade table as an immutable ``YYYY/MM`` release, and return its report.

    The store retains superseded duplicates, while the release has only deduplicated rows, so any
    Parquet reader can query it. The release is pinned to the store version at the start of the
    first run, even when resumed later, and the store can keep ingesting batches meanwhile. A store
    from ``open_trade_store`` holds source trades and needs ``catalog`` to enrich them.
    """
    stored_limits = (
        read_release_limits(storage.qualify_path(store.spark, f"{out}/{config.venue}"))
        or {}
    )
    version = stored_limits.get("store_version", store.version())

    def load_records() -> DataFrame:
        if catalog is None:
            return store.read_by_month(version)
        sources = as_sources(store.spark, catalog)
        enriched = build_records(
            sources, "trades", store.read(version), config, as_stored=True
        )
        return repartition_by_month(enriched)

    tables = {"trades": load_records}
    limits = {"store_version": version}
    return build_release(
        store.spark,
        tables,
        out,
        config,
        limits,
        plain=True,
        table_type=PrepartitionedTable,
    )
