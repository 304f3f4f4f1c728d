"""Export the source tables as JSON Lines partitioned by month, the release interchange format."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from oddsledger.config import DEFAULT_CONFIG, ReleaseConfig
from oddsledger.operators.secrets import CredentialLeakError, contains_secret_fragment
from oddsledger.plans.records import export_records, write_records
from oddsledger.schemas import (
    PUBLISHED_TABLES,
    SOURCE_DAILY_PERIOD,
    resolve_table_names,
)
from oddsledger.session import run_in_parallel, new_scratch_folder, create_metadata_df
from oddsledger.sources.layout import is_plain_release
from oddsledger.sources.monthly import MonthlyTable, MonthStatus
from oddsledger.sources.storage import qualify_path
from oddsledger.sources.tables import SourceLike, as_sources

BAR_OVERVIEW_COLUMNS = (
    "price_bar_id",
    "instrument_id",
    "observed_at",
    "released_at",
    "close",
    "volume",
)


def scan_source_table(
    spark: SparkSession,
    source: SourceLike,
    table: str = "price_bars",
    columns: Sequence[str] = BAR_OVERVIEW_COLUMNS,
    where: Column | str | None = f"bar_period = '{SOURCE_DAILY_PERIOD}'",
    key_table: str | None = "prediction_outcomes",
) -> DataFrame:
    """Scan a source table with a projection and filter. Defaults to the catalog's daily bars."""
    return as_sources(spark, source).scan(table, columns, where, key_table)


def write_jsonl_monthly(
    records: DataFrame,
    out: str,
    table: str,
    resume: bool = True,
    config: ReleaseConfig = DEFAULT_CONFIG,
    gzip: bool = True,
) -> list[MonthStatus]:
    """Write a table's records under ``out``, or raise ``CredentialLeakError`` and write nothing."""
    target = MonthlyTable.json_lines(records.sparkSession, out, table, gzip=gzip)
    return write_records(records, table, target, config, resume)


def export_tables(
    spark: SparkSession,
    source: SourceLike,
    out: str,
    table: str | None = None,
    resume: bool = False,
    config: ReleaseConfig = DEFAULT_CONFIG,
    plain: bool = False,
    table_type: type[MonthlyTable] = MonthlyTable,
    gzip: bool = True,
) -> DataFrame:
    """Export all five tables, or only ``table``, and report the action taken for each month.

    Each source is fully scanned once; for repeatable sources, fact rows are first counted by key.
    With ``resume``, months marked complete by an earlier run are skipped, and already staged tables
    are committed without rereading the source. Otherwise every month is overwritten, and months
    whose source rows no longer exist are reported as ``stale``. Months use ``YYYY/MM`` directories
    if ``plain`` is set or the export already uses that layout. Pass a subclass as ``table_type`` to
    customize storage. Without ``gzip``, the files are uncompressed and many times larger.
    """
    tables = resolve_table_names(table)
    sources = as_sources(spark, source)
    plain = plain or is_plain_release(qualify_path(spark, out))

    def export_table(table_name: str) -> list[MonthStatus]:
        build_records = partial(
            export_records, sources, table_name, config, placed=True
        )
        target = table_type.json_lines(spark, out, table_name, plain, gzip)
        return write_records(build_records, table_name, target, config, resume)

    report = [
        (table_name, status.period, status.action, status.rows)
        for table_name, statuses in zip(
            tables, run_in_parallel(spark, export_table, tables)
        )
        for status in statuses
    ]
    return create_metadata_df(
        spark,
        report,
        "table_name string, period string, action string, marker_rows bigint",
    )


def select_display_columns(df: DataFrame, *leading_columns: str) -> DataFrame:
    """Move ``leading_columns`` to the front and drop the constant ``license`` column."""
    other_columns = [
        name for name in df.columns if name not in (*leading_columns, "license")
    ]
    return df.selectExpr(*leading_columns, *other_columns)


def _export_and_read(
    spark: SparkSession,
    source: SourceLike,
    table: str,
    out: str | None,
    config: ReleaseConfig,
) -> DataFrame:
    out = out or new_scratch_folder(spark, "export")
    export_tables(spark, source, out, table, resume=True, config=config)
    return MonthlyTable.json_lines(spark, out, table).read()


def export_markets(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    config: ReleaseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export all markets, with their outcomes and first resolution nested, and read them back."""
    exported = _export_and_read(spark, source, "markets", out, config)
    return select_display_columns(exported, "market_id", "period")


def export_outcomes(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    config: ReleaseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export all outcomes, partitioned by their market's creation month, and read them back."""
    exported = _export_and_read(spark, source, "outcomes", out, config)
    return select_display_columns(exported, "instrument_id", "period")


def export_candles(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    config: ReleaseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export the daily bars of known instruments, and read them back."""
    exported = _export_and_read(spark, source, "candles_1d", out, config)
    return select_display_columns(exported, "period")


def export_resolutions(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    config: ReleaseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export all resolutions with the winning outcome's label, and read them back."""
    exported = _export_and_read(spark, source, "resolutions", out, config)
    return select_display_columns(exported, "resolution_id", "period")


def export_trades(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    config: ReleaseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export all trades, keeping duplicates and flagging synthetic marks, and read them back."""
    exported = _export_and_read(spark, source, "trades", out, config)
    return select_display_columns(exported, "trade_id", "period")


def export_credential_guard(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    config: ReleaseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export each table independently and report which were aborted by a credential leak."""
    out = out or new_scratch_folder(spark, "export")
    sources = as_sources(spark, source)

    def try_export(table: str) -> tuple:
        records = export_records(sources, table, config, placed=True)
        try:
            statuses = write_jsonl_monthly(
                records, out, table, resume=False, config=config
            )
        except CredentialLeakError:
            offending_df = records.filter(
                contains_secret_fragment(records, config.credential_fragment)
            )
            return table, offending_df.count(), True, 0
        return table, 0, False, sum(status.rows for status in statuses)

    return create_metadata_df(
        spark,
        run_in_parallel(spark, try_export, PUBLISHED_TABLES),
        "table_name string, offending_rows bigint, aborted boolean, completed_rows bigint",
    )
