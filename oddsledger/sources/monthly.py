"""Tables partitioned by month, with single-pass, resumable writes.

See ``layout`` for the partition folder layout and ``commits`` for the commit protocol.
"""

import io
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, call_function, col, lit

from oddsledger.functions.dates import outside_months, within_months, year_and_month
from oddsledger.operators.placement import TASK_COLUMN
from oddsledger.operators.relational import rebalance
from oddsledger.schemas import Columns, to_arrow_schema, to_ddl, get_published_table
from oddsledger.session import empty_table
from oddsledger.sources import layout, storage
from oddsledger.sources.commits import MonthFolder, StagedMonths
from oddsledger.sources.waves import (
    WRITE_FAILURES,
    bisect_periods,
    is_recoverable_failure,
    run_waves,
)

MAX_ROWS_PER_FILE = 2_000_000

LINE_OPTIONS = {
    "pathGlobFilter": "*.{jsonl,json,txt,jsonl.gz,json.gz}",
    "lineSep": "\n",
}
_READ_OPTIONS = {
    "parquet": {"pathGlobFilter": "*.parquet"},
    "json": LINE_OPTIONS | {"mode": "FAILFAST"},
    "text": LINE_OPTIONS,
}
_WRITE_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"ignoreNullFields": "false"},
    "text": {},
}
# Every line repeats the field names and licence, so even the fastest level compresses well.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_GZIP_RATIO = 10
# Capacity of the approx_top_k sketch. Its counts are exact as long as all distinct months fit.
_MONTHS_TALLIED = 100_000

ConstantColumns = dict[str, Column]
# A DataFrame, or a factory that is called only if the data is needed.
DataFrameOrFactory = DataFrame | Callable[[], DataFrame]

logger = logging.getLogger(__name__)


class MonthStatus(NamedTuple):
    """The outcome of a write for one month.

    ``action`` is ``written``, ``skipped`` if the month was already complete, or ``stale`` if it now
    has no rows but still holds files from an earlier run. Stale files are never deleted.
    """

    period: str
    rows: int
    action: str


def order_for_publish(
    df: DataFrame, order: Sequence[str], constants: ConstantColumns | None = None
) -> DataFrame:
    """Repartition by month and sort within each file. Large months are split across tasks.

    The ``constants`` columns are added afterwards to keep them out of the shuffle.
    """
    return _sort_within_files(repartition_by_month(df), order, constants)


def repartition_by_month(df: DataFrame) -> DataFrame:
    """Repartition by ``period``, splitting each month across tasks according to its size."""
    return rebalance(
        df, ["period"], "instrument_id" if "instrument_id" in df.columns else None
    )


def _sort_within_files(
    df: DataFrame, order: Sequence[str], constants: ConstantColumns | None
) -> DataFrame:
    monthly_df = layout.with_partition_columns(df)
    sorted_df = monthly_df.sortWithinPartitions(
        "year", "month", *map(asc_nulls_last, order)
    )
    return sorted_df.withColumns(constants or {})


class MonthlyTable:
    """A table partitioned by month. A month is complete once its marker and all its files exist.

    ``plain`` selects the layout of a new table; a table with existing partitions keeps its layout.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str,
        columns: Columns,
        order: Sequence[str] = (),
        plain: bool = False,
        gzip: bool = False,
    ):
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        self.file_format = file_format
        self.columns = columns
        self.order = order
        self._plain = plain
        self._write_options = _WRITE_OPTIONS[file_format] | (
            _GZIP_OPTIONS if gzip else {}
        )

    @classmethod
    def parquet(
        cls, spark: SparkSession, root: str, table: str, plain: bool = False
    ) -> "MonthlyTable":
        """Open a published table stored as Snappy Parquet, with nested values as JSON strings."""
        spec = get_published_table(table)
        return cls(spark, f"{root}/{table}", "parquet", spec.columns, spec.order, plain)

    @classmethod
    def json_lines(
        cls,
        spark: SparkSession,
        root: str,
        table: str,
        plain: bool = False,
        gzip: bool = True,
    ) -> "MonthlyTable":
        """Open a published table stored as JSON Lines.

        Nested values are written as nested JSON and read back as strings. ``gzip`` compresses new
        files. Reads accept both compressed and uncompressed files.
        """
        spec = get_published_table(table)
        return cls(
            spark, f"{root}/{table}", "json", spec.columns, spec.order, plain, gzip
        )

    @classmethod
    def raw_lines(cls, spark: SparkSession, root: str, table: str) -> "MonthlyTable":
        """Open an exported table as unparsed text lines, which may be malformed."""
        return cls(spark, f"{root}/{table}", "text", {"line": "string"})

    def periods(self) -> list[str]:
        return list(dict(layout.list_month_folders(self.folder)))

    def is_plain(self) -> bool:
        return layout.is_plain(self.folder, self._plain)

    def months(
        self, periods: Collection[str] | None = None
    ) -> Iterator[tuple[str, MonthFolder]]:
        """Yield ``(period, MonthFolder)`` for each month, optionally limited to ``periods``."""
        for period, folder in layout.list_month_folders(self.folder):
            if periods is None or period in periods:
                yield period, MonthFolder(
                    folder, holds_lines=self.file_format != "parquet"
                )

    def sizes(self, periods: Collection[str] | None = None) -> dict[str, int]:
        """Return the size in bytes of each month with data files, optionally only for ``periods``.

        Gzip files are counted at their estimated uncompressed size.
        """
        return {
            period: sum(
                n * (_GZIP_RATIO if f.endswith(".gz") else 1) for f, n in files.items()
            )
            for period, month in self.months(periods)
            if (files := month.data_files(self.file_format))
        }

    def completed(self, periods: Collection[str] | None = None) -> dict[str, int]:
        """Return the row count in each complete month's marker, optionally only for ``periods``."""
        counts = (
            (period, month.marked_rows()) for period, month in self.months(periods)
        )
        return {period: count for period, count in counts if count is not None}

    def unmarked(self) -> list[str]:
        """Return the months that have data, no marker and no files known to be missing."""
        return [
            period
            for period, month in self.months()
            if month.data_files(self.file_format)
            and not (month.markers() or month.is_partial())
        ]

    def unfinished(self) -> set[str]:
        """Return the months that are missing a recorded file or have uncommitted staged files."""
        pending = {period for staged in self.staged() for period in staged.waiting()}
        return pending | {
            period for period, month in self.months() if month.is_partial()
        }

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read all months, or only ``periods``, deriving ``period`` from the partition path."""
        months = layout.list_month_folders(self.folder)
        folders = [
            folder for period, folder in months if periods is None or period in periods
        ]
        if not folders:
            return empty_table(self.spark, self.columns | {"period": "string"})
        reader = self.spark.read.format(self.file_format).options(
            **_READ_OPTIONS[self.file_format]
        )
        if all(folder.startswith(f"{self.folder}/year=") for folder in folders):
            reader = reader.schema(f"{to_ddl(self.columns)}, year string, month string")
            reader, period = (
                reader.option("basePath", self.folder),
                layout.period_from_partitions(),
            )
        else:
            reader, period = (
                reader.schema(to_ddl(self.columns)),
                layout.period_from_file_path(),
            )
        df = reader.load(list(map(storage.literal_path, folders)))
        return df.withColumn("period", period).drop("year", "month")

    def row_counts(self, periods: Collection[str] | None = None) -> dict[str, int]:
        """Count the rows per month by reading the data files."""
        text_table = MonthlyTable(self.spark, self.folder, "text", {"line": "string"})
        df = (self if self.file_format == "parquet" else text_table).read(periods)
        return dict(df.groupBy("period").count().collect())

    def write(
        self,
        rows: DataFrameOrFactory,
        resume: bool = True,
        constants: ConstantColumns | None = None,
        time_col: str | None = None,
    ) -> list[MonthStatus]:
        """Write rows to their ``period`` partitions in a single pass.

        All rows are staged before any month is committed, so a failed validation check aborts the
        whole write. With ``resume``, complete months are skipped, and the input is not read at all
        if an interrupted run already staged the rest. Any other month is overwritten in full, so a
        partially written month gets no duplicates.

        A failure leaves no partial files. Only then is the input read again, to finish the months
        before the failing one. ``time_col`` names the Unix seconds column that determines the
        month, which enables predicate pushdown. Rows already distributed by a
        ``BalancedPartitioner`` are written without another shuffle.
        """
        skip_lists = [
            staged.completes for staged in self.staged() if staged.completes is not None
        ]
        recovered, completed = self.recover(), self.completed()
        # External writers of plain Parquet leave no marker, so any data file completes a month.
        if (
            self.file_format == "parquet"
            and self.is_plain()
            and (unmarked := self.unmarked())
        ):
            completed |= dict.fromkeys(unmarked, 0) | self.row_counts(unmarked)

        written = recovered if resume else {}
        if not (
            resume and any(completed.keys() >= set(periods) for periods in skip_lists)
        ):
            df = rows() if callable(rows) else rows
            written |= self._write_all(
                df, completed if resume else {}, constants, time_col
            )
        unwritten_action = "skipped" if resume else "stale"
        statuses = [
            MonthStatus(
                period, count, "written" if period in written else unwritten_action
            )
            for period, count in (completed | written).items()
        ]
        return sorted(statuses, key=lambda status: year_and_month(status.period))

    def _write_all(
        self,
        rows: DataFrame,
        skip: Collection[str],
        constants: ConstantColumns | None,
        time_col: str | None,
    ) -> dict[str, int]:
        if skip:
            rows = rows.filter(~col("period").isin(list(skip)))
            rows = (
                rows.filter(outside_months(col(time_col), skip)) if time_col else rows
            )
        try:
            return self._commit(self._stage(rows, constants, others=skip))
        except WRITE_FAILURES as error:
            if not is_recoverable_failure(error):
                raise
            logger.warning(
                "%s failed, so the month at fault is sought: %.500s", self.folder, error
            )

        def write_periods(periods: list[str]) -> list[tuple[str, int]]:
            df = rows.filter(col("period").isin(periods))
            df = df.filter(within_months(col(time_col), periods)) if time_col else df
            return list(self.replace_months(df, constants).items())

        # This scans every row, so a failed validation still aborts before any month is committed.
        all_periods = [row.period for row in rows.select("period").distinct().collect()]
        return dict(
            run_waves(
                bisect_periods(sorted(all_periods, key=year_and_month)), write_periods
            )
        )

    def finish(self, rows: DataFrame, periods: list[str]) -> list[MonthStatus]:
        """Write the full contents of ``periods``, marking months with no rows as empty.

        A month that has no rows but still holds old files is reported as stale instead.
        """
        counts = self.replace_months(rows)
        stale_months = self.sizes(periods - counts.keys())
        statuses = []
        for period in periods:
            if period in stale_months:
                logger.warning("%s %s has old files", self.folder, period)
            elif period not in counts:
                self._mark_empty(period)
            action = "stale" if period in stale_months else "written"
            statuses.append(MonthStatus(period, counts.get(period, 0), action))
        return statuses

    def replace_months(
        self, rows: DataFrame, constants: ConstantColumns | None = None
    ) -> dict[str, int]:
        """Overwrite the months present in ``rows`` in one job and return their row counts."""
        return self._commit(self._stage(rows, constants))

    def staged(self) -> list[StagedMonths]:
        """Return the writes that interrupted runs fully staged but did not finish committing."""
        return StagedMonths.pending(self.spark, *self.folder.rsplit("/", 1))

    def recover(self) -> dict[str, int]:
        """Commit pending staged writes and return the row count of each month this completes."""
        return {
            p: count
            for staged in self.staged()
            for p, count in self._commit(staged).items()
        }

    def commit_month(self, staged: StagedMonths, period: str) -> bool:
        """Commit one month. Subclasses can override this, e.g. to register it in a catalog."""
        return staged.commit(period)

    def _commit(self, staged: StagedMonths) -> dict[str, int]:
        try:
            committed = {
                p: count
                for p, count in staged.rows.items()
                if self.commit_month(staged, p)
            }
            staged.close()
        except WRITE_FAILURES as error:
            # The data is safely staged, so raise an error that does not trigger a rewrite.
            raise RuntimeError(
                f"run again to finish committing {staged.uri}"
            ) from error
        return committed

    def _stage(
        self,
        rows: DataFrame,
        constants: ConstantColumns | None,
        others: Collection[str] | None = None,
    ) -> StagedMonths:
        staging = storage.StagingFolder(*self.folder.rsplit("/", 1))
        plain = self.is_plain()
        try:
            counts = self._save(rows, constants, StagedMonths.data_folder(staging.uri))
            for period in counts:
                storage.ensure_folder_creatable(
                    f"{self.folder}/{layout.month_folder_path(period, plain)}"
                )
            return StagedMonths.record(
                self.spark, staging, counts, self.file_format, plain, others
            )
        except Exception:
            staging.discard()
            raise

    def _arrange(self, rows: DataFrame, constants: ConstantColumns | None) -> DataFrame:
        return order_for_publish(rows, self.order, constants)

    def _save(
        self, rows: DataFrame, constants: ConstantColumns | None, folder: str
    ) -> dict[str, int]:
        """Write month partitions to a new folder and return their row counts.

        Rows are counted during the write. For Parquet, the total must match the file footers.
        """
        metrics = Observation()
        capacity = lit(_MONTHS_TALLIED)
        sketch = call_function(
            "approx_top_k", layout.period_from_partitions(), capacity, capacity
        )
        output_df = rows.selectExpr(*self.columns, "period")
        if TASK_COLUMN in rows.columns:
            sorted_df = _sort_within_files(output_df, self.order, constants)
        else:
            sorted_df = self._arrange(output_df, constants)
        (
            sorted_df.observe(
                metrics, F.count("*").alias("rows"), sketch.alias("months")
            )
            .write.format(self.file_format)
            .options(maxRecordsPerFile=MAX_ROWS_PER_FILE, **self._write_options)
            .save(folder, partitionBy=["year", "month"])
        )
        staged_table = MonthlyTable(self.spark, folder, self.file_format, self.columns)
        if not (periods := staged_table.periods()):
            return {}
        use_sketch = self.file_format != "parquet" and len(periods) <= _MONTHS_TALLIED
        counts = (
            dict(metrics.get["months"]) if use_sketch else staged_table.row_counts()
        )
        if (total := sum(counts.get(period, 0) for period in periods)) != metrics.get[
            "rows"
        ]:
            raise RuntimeError(
                f"{self.folder}: wrote {metrics.get['rows']} rows but counted {total}"
            )
        return counts

    def _mark_empty(self, period: str) -> None:
        """Mark a month as complete with zero rows.

        Readers of the plain layout only look at data files, so it also gets an empty Parquet file.
        """
        folder = f"{self.folder}/{layout.month_folder_path(period, self.is_plain())}"
        if self.is_plain():
            pq.write_table(
                to_arrow_schema(self.columns).empty_table(), buffer := io.BytesIO()
            )
            storage.write_bytes(f"{folder}/part-empty.parquet", buffer.getvalue())
        MonthFolder(folder).mark(0)


class PrepartitionedTable(MonthlyTable):
    """A table that skips the shuffle for input already grouped by month, such as a table scan."""

    def _arrange(self, rows: DataFrame, constants: ConstantColumns | None) -> DataFrame:
        return _sort_within_files(rows, self.order, constants)


def read_table(
    spark: SparkSession, release: str, table: str, month: str | None = None
) -> DataFrame:
    """Read a release table, or one month of it, with Spark's native Parquet reader."""
    layout.validate_period(month)
    return MonthlyTable.parquet(spark, release, table).read(
        None if month is None else [month]
    )
