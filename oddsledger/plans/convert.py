"""Convert a JSON Lines export into typed, deduplicated Parquet partitioned by month."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from oddsledger.operators.checks import total
from oddsledger.operators.lines import (
    select_accepted_rows,
    parse_lines,
    select_rejected_lines,
)
from oddsledger.operators.trades import dedupe_trades
from oddsledger.schemas import resolve_table_names
from oddsledger.session import cached, run_in_parallel, create_metadata_df
from oddsledger.sources.commits import IncompleteMonthError
from oddsledger.sources.file_tree import data_files, build_file_inventory, list_tree
from oddsledger.sources.layout import validate_period, is_plain_release
from oddsledger.sources.monthly import MonthlyTable
from oddsledger.sources.storage import qualify_path
from oddsledger.sources.waves import plan_waves, run_waves, wave_rows

REJECTED_FOLDER = "rejected"

_TYPICAL_LINE_BYTES = 800
_REPORT_SCHEMA = """table_name string, period string, action string, line_count bigint, blank_lines bigint,
    rejected_lines bigint, duplicate_rows bigint, row_count bigint, unreadable_files bigint"""

logger = logging.getLogger(__name__)


class _MonthReport(NamedTuple):
    period: str
    action: str
    line_count: int | None = None
    blank_lines: int | None = None
    rejected_lines: int | None = None
    duplicate_rows: int | None = None
    row_count: int = 0
    unreadable_files: int = 0


def read_jsonl(
    spark: SparkSession, raw: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Return an exported table's typed rows and the lines that are not one strict JSON object."""
    parsed = parse_lines(MonthlyTable.raw_lines(spark, raw, table).read(), table)
    return select_accepted_rows(parsed, table), select_rejected_lines(parsed, table)


def convert_tables(
    spark: SparkSession,
    raw: str,
    out: str,
    table: str | None = None,
    month: str | None = None,
    keep_going: bool = False,
    plain: bool = False,
    table_type: type[MonthlyTable] = MonthlyTable,
) -> DataFrame:
    """Convert all data under ``raw``, or one table or month, and report line counts per month.

    Months already in ``out`` are reported as ``kept`` with their row count and their input is not
    read, so an interrupted conversion can be resumed by rerunning it. A month missing any of its
    output files is converted again. Malformed lines are quarantined in ``out/rejected``, by table
    and month. Trades are deduplicated, keeping the earliest received record of each event.

    If a month cannot be written, its error is raised after all earlier months are committed. The
    same applies if its export is known to be incomplete or has fewer lines than its marker records,
    since later runs would never replace the partial output. With ``keep_going``, the month is
    reported as ``failed`` instead. New months use plain ``YYYY/MM`` directories if ``plain`` is set
    or the release already uses that layout. Pass a subclass as ``table_type`` to customize storage.
    """
    validate_period(month)
    plain = plain or is_plain_release(qualify_path(spark, out))

    def convert_table(table_name: str) -> list[tuple]:
        raw_table = MonthlyTable.raw_lines(spark, raw, table_name)
        quarantine = MonthlyTable.raw_lines(
            spark, f"{out}/{REJECTED_FOLDER}", table_name
        )
        target = table_type.parquet(spark, out, table_name, plain)
        incomplete_periods = raw_table.unfinished()
        export_sizes = dict.fromkeys(incomplete_periods, 0) | raw_table.sizes()
        sizes = {
            period: size
            for period, size in export_sizes.items()
            if month in (None, period)
        }
        if not sizes:
            logger.warning("%s has no exported lines to convert", table_name)
        quarantine.recover()
        target.recover()
        completed = _get_completed_months(target, month)
        quarantined_periods = set()
        pending = {
            period: sizes[period]
            for period in sizes.keys() - {report.period for report in completed}
        }

        def convert_batch(periods: list[str]) -> list[_MonthReport]:
            if incomplete := incomplete_periods.intersection(periods):
                raise IncompleteMonthError(
                    f"the export of {table_name} {min(incomplete)} is unfinished; resume it"
                )
            return _convert_months(
                raw_table, table_name, periods, target, quarantine, quarantined_periods
            )

        converted = run_waves(
            plan_waves(pending, wave_rows(spark) * _TYPICAL_LINE_BYTES),
            convert_batch,
            (lambda period: _MonthReport(period, "failed")) if keep_going else None,
        )
        return [(table_name, *report) for report in sorted(completed + converted)]

    reports = run_in_parallel(spark, convert_table, resolve_table_names(table))
    return create_metadata_df(
        spark, [row for report in reports for row in report], _REPORT_SCHEMA
    )


def _get_completed_months(
    target: MonthlyTable, month: str | None
) -> list[_MonthReport]:
    """Return a report for each completed month, with row counts read from its data files.

    A month without a completion marker comes from an external writer. In the plain layout, it is
    complete if it has any data file, and is left unchanged. Otherwise all its files must be
    readable, and a marker is then written for it.
    """
    marked = {period for period in target.completed() if month in (None, period)}
    row_counts = target.row_counts(marked) if marked else {}
    reports = [
        _MonthReport(period, "kept", row_count=row_counts.get(period, 0))
        for period in marked
    ]
    if not (
        unmarked := [period for period in target.unmarked() if month in (None, period)]
    ):
        return reports

    files = data_files(list_tree(target.spark, *target.folder.rsplit("/", 2), month))
    inventory = build_file_inventory(files.filter(col("period").isin(unmarked)))
    aggregates = total("row_count"), count_if(col("row_count").isNull())
    for period, row_count, unreadable_count in (
        inventory.groupBy("period").agg(*aggregates).collect()
    ):
        if not target.is_plain():
            if unreadable_count:
                continue
            dict(target.months([period]))[period].mark(row_count)
        reports.append(
            _MonthReport(
                period, "kept", row_count=row_count, unreadable_files=unreadable_count
            )
        )
    return reports


def _convert_months(
    raw_table: MonthlyTable,
    table: str,
    periods: list[str],
    target: MonthlyTable,
    quarantine: MonthlyTable,
    quarantined_periods: set[str],
) -> list[_MonthReport]:
    """Convert a batch of months, adding those with rejected lines to ``quarantined_periods``."""
    with cached(parse_lines(raw_table.read(periods), table)) as parsed:
        counts_df = parsed.groupBy("period").agg(
            *map(count, ["*", "record", "rejected_line"])
        )
        counts_by_period = {period: counts for period, *counts in counts_df.collect()}
        for period, expected in raw_table.completed(periods).items():
            if (line_count := counts_by_period.get(period, [0])[0]) < expected:
                raise IncompleteMonthError(
                    f"the export of {table} {period} has {line_count} of {expected} lines"
                )
        # Write rejected lines first, so that a month is never committed without them.
        if (
            to_quarantine := {
                period
                for period, (*_, rejected) in counts_by_period.items()
                if rejected
            }
            - quarantined_periods
        ):
            rejected_df = select_rejected_lines(parsed, table).filter(
                col("period").isin(to_quarantine)
            )
            quarantined_periods.update(quarantine.replace_months(rejected_df))
        accepted_df = select_accepted_rows(parsed, table)
        statuses = target.finish(
            dedupe_trades(accepted_df) if table == "trades" else accepted_df, periods
        )

    reports = []
    for period, row_count, _ in statuses:
        line_count, accepted, rejected = counts_by_period.get(period, (0, 0, 0))
        blank = line_count - accepted - rejected
        duplicates = accepted - row_count
        reports.append(
            _MonthReport(
                period, "converted", line_count, blank, rejected, duplicates, row_count
            )
        )
    return reports
