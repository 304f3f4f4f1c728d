"""Crash-safe commit protocol for moving staged monthly partitions into a table.

1. A single job writes all months to a staging folder next to the table.
2. A *file index* is written for each month, then a *ledger* listing the staged months. From this
   point the source is no longer needed, and any later run can complete the commit.
3. Each month is committed in order: the file index, the data files, and finally the *done marker*.

A month is partial if an indexed file is missing or its index is truncated, whatever else it holds.
Superseded files are never deleted: they are archived in ``_replaced`` next to the table.
"""

import logging
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Row, SparkSession

from oddsledger.functions.dates import year_and_month
from oddsledger.session import create_metadata_df
from oddsledger.sources import storage
from oddsledger.sources.layout import MANIFEST_NAME, month_folder_path

MARKER_NAME = "_done.json"
FILE_INDEX_NAME = "_files.json"
REPLACED_FOLDER = "_replaced"
DATA_FILE_SUFFIXES = {"parquet": (".parquet",)} | dict.fromkeys(
    ["json", "text"], (".jsonl", ".json", ".txt", ".jsonl.gz", ".json.gz")
)

_LEDGER_NAME = "_ledger.json"
_CLOSED_NAME = "_closed.json"

logger = logging.getLogger(__name__)


class IncompleteMonthError(OSError):
    """Raised when a job depends on a monthly partition that is missing files."""


def _read_file_index(uri: str) -> dict | None:
    """Return a month's file index, or None if it is missing or corrupt."""
    try:
        file_index = storage.read_json(f"{uri}/{FILE_INDEX_NAME}")
        return {"run": file_index["run"], "files": dict(file_index["files"])}
    except (ValueError, KeyError, TypeError):
        return None


class MonthFolder:
    """A snapshot of a monthly partition folder, based on a single directory listing."""

    def __init__(self, uri: str, holds_lines: bool = False):
        self.uri, self._holds_lines = uri, holds_lines
        self.sizes = storage.get_file_sizes(uri)
        self.record = _read_file_index(uri) if FILE_INDEX_NAME in self.sizes else None

    def data_files(self, *file_formats: str) -> dict[str, int]:
        suffixes = sum((DATA_FILE_SUFFIXES[name] for name in file_formats), ())
        metadata_files = MARKER_NAME, FILE_INDEX_NAME, MANIFEST_NAME
        names = [
            name
            for name in self.sizes
            if name.endswith(suffixes) and name not in metadata_files
        ]
        return {name: self.sizes[name] for name in names}

    def markers(self) -> list[str]:
        """List the done markers: this library's, and other writers' ``NAME.done`` for JSON Lines."""
        sidecar_markers = (
            [f"{name}.done" for name in self.data_files("json")]
            if self._holds_lines
            else []
        )
        return [name for name in (MARKER_NAME, *sidecar_markers) if name in self.sizes]

    def is_partial(self) -> bool:
        """Return whether an indexed file is missing or the wrong size, or the index is corrupt."""
        if self.record is None:
            return FILE_INDEX_NAME in self.sizes
        return not self.record["files"].items() <= self.sizes.items()

    def lacks_manifested_file(self) -> bool:
        """Return whether a file listed in the manifest is missing or the wrong size.

        Other writers produce no file index, so this is the only way to detect data loss in their
        partitions. Returns False if the manifest is unreadable.
        """
        try:
            manifest_files = storage.read_json(f"{self.uri}/{MANIFEST_NAME}")["files"]
            return any(
                self.sizes.get(file["path"]) != int(file["size_bytes"])
                for file in manifest_files
            )
        except (ValueError, KeyError, TypeError):
            return False

    def marked_rows(self) -> int | None:
        """Return the row count from the done marker, or None if the month is incomplete."""
        if self.is_partial() or not self.markers():
            return None
        try:
            return int(storage.read_json(f"{self.uri}/{self.markers()[0]}")["rows"])
        except (ValueError, KeyError, TypeError):
            return None

    def mark(self, row_count: int) -> None:
        marker = {"rows": row_count, "completed_at": storage.utc_timestamp()}
        storage.write_json(f"{self.uri}/{MARKER_NAME}", marker)


class StagedMonths:
    """Fully written monthly partitions in a staging folder, waiting to be committed to their table.

    ``completes`` lists all of the table's months if the staged ones were the only ones missing.
    """

    def __init__(
        self, spark: SparkSession, uri: str, own: storage.StagingFolder | None = None
    ):
        self.spark, self.uri, self._own = spark, uri, own
        self._root, self._run = uri.rsplit("/", 1)
        self._ledger = storage.read_json(f"{uri}/{_LEDGER_NAME}")
        self.table: str = self._ledger["table"]
        self.rows: dict[str, int] = self._ledger["rows"]
        self.completes: list[str] | None = self._ledger["completes"]

    @staticmethod
    def data_folder(uri: str) -> str:
        """Return the path inside a staging folder where a job writes its monthly partitions."""
        return f"{uri}/months"

    @classmethod
    def record(
        cls,
        spark: SparkSession,
        staging: storage.StagingFolder,
        row_counts: Mapping[str, int],
        file_format: str,
        plain: bool,
        other_periods: Collection[str] | None = None,
    ) -> "StagedMonths":
        """Write the file indexes and the ledger that make the staged months recoverable.

        ``other_periods`` lists all other months of the table, if known.
        """
        for period in row_counts:
            month_folder = MonthFolder(
                f"{cls.data_folder(staging.uri)}/{month_folder_path(period)}"
            )
            file_index = {
                "run": staging.uri.rpartition("/")[2],
                "files": month_folder.data_files(file_format),
            }
            storage.write_json(f"{month_folder.uri}/{FILE_INDEX_NAME}", file_index)
        ledger = {
            "table": staging.label,
            "format": file_format,
            "plain": plain,
            "rows": {
                period: row_counts[period]
                for period in sorted(row_counts, key=year_and_month)
            },
            "completes": (
                None if other_periods is None else [*other_periods, *row_counts]
            ),
        }
        storage.write_json(f"{staging.uri}/{_LEDGER_NAME}", ledger)
        return cls(spark, staging.uri, staging)

    @classmethod
    def pending(
        cls, spark: SparkSession, root: str, table: str
    ) -> list["StagedMonths"]:
        """Return the unfinished commits that interrupted runs left for a table under ``root``."""
        return [
            cls(spark, uri)
            for uri in storage.StagingFolder.left_under(root, table)
            if set(storage.list_file_names(uri)) & {_LEDGER_NAME, _CLOSED_NAME}
            == {_LEDGER_NAME}
        ]

    def waiting(self) -> dict[str, int]:
        """Return the row count of each uncommitted month that can still be committed."""
        return {
            p: row_count
            for p, row_count in self.rows.items()
            if self._is_waiting(*self._folders(p))
        }

    def commit(self, period: str) -> bool:
        """Move one month into the table and mark it done, resuming an interrupted commit if needed.

        Returns False if there was nothing to do: the month is already committed, or some of its
        files have been lost and it must be rewritten.
        """
        source, target = self._folders(period)
        if not self._is_waiting(source, target):
            return False
        file_index = source.record or target.record
        if storage.exists(target.uri) or not storage.can_rename(target.uri):
            self._set_aside(target, period, {*target.markers(), MANIFEST_NAME})
            storage.write_json(f"{target.uri}/{FILE_INDEX_NAME}", file_index)
            stale_files = (
                target.data_files(self._ledger["format"]).keys() - file_index["files"]
            )
            self._set_aside(
                target, period, stale_files | {f".{name}.crc" for name in stale_files}
            )
        if source.sizes:
            self._move(source, target.uri)
        target.mark(self.rows[period])
        return True

    def close(self) -> None:
        """Finalize the commit. Only the run that created the staging folder deletes it."""
        storage.write_json(
            f"{self.uri}/{_CLOSED_NAME}", {"closed_at": storage.utc_timestamp()}
        )
        if self._own is not None:
            self._own.discard()

    def _folders(self, period: str) -> tuple[MonthFolder, MonthFolder]:
        source_uri = f"{self.data_folder(self.uri)}/{month_folder_path(period)}"
        target_uri = f"{self._root}/{self.table}/{month_folder_path(period, self._ledger['plain'])}"
        return MonthFolder(source_uri), MonthFolder(
            target_uri, self._ledger["format"] != "parquet"
        )

    def _is_waiting(self, source: MonthFolder, target: MonthFolder) -> bool:
        file_index = source.record or target.record
        if file_index is None or file_index["run"] != self._run:
            return False
        is_committed = target.record == file_index and target.marked_rows() is not None
        return (
            not is_committed
            and file_index["files"].items() <= (target.sizes | source.sizes).items()
        )

    def _set_aside(
        self, month_folder: MonthFolder, period: str, file_names: set[str]
    ) -> None:
        """Archive files with a ``.replaced`` suffix, so that no reader's file pattern matches them."""
        archive_uri = (
            f"{self._root}/{REPLACED_FOLDER}/{self._run.partition('-')[2]}/{period}"
        )
        if existing_files := file_names & month_folder.sizes.keys():
            logger.info(
                "%d earlier files of %s are now in %s",
                len(existing_files),
                month_folder.uri,
                archive_uri,
            )
        for name in existing_files:
            storage.move_file(
                f"{month_folder.uri}/{name}", f"{archive_uri}/{name}.replaced"
            )

    def _move(self, source: MonthFolder, target_uri: str) -> None:
        source_uri = source.uri
        if storage.can_rename(source_uri):
            return storage.move_folder(source_uri, target_uri)

        # Object stores move files by copying them, so distribute the work across tasks. A retried
        # task skips the files that were already moved.
        def move_files(files: Iterable[Row]) -> None:
            for file in files:
                if storage.exists(f"{source_uri}/{file.name}"):
                    storage.move_file(
                        f"{source_uri}/{file.name}", f"{target_uri}/{file.name}"
                    )

        num_tasks = min(len(source.sizes), self.spark.sparkContext.defaultParallelism)
        files_df = create_metadata_df(self.spark, zip(source.sizes), "name string")
        files_df.repartition(num_tasks).foreachPartition(move_files)
