"""Inspect and recover an interrupted export, conversion or release without reading its source."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from oddsledger.schemas import PUBLISHED_TABLES, resolve_table_names
from oddsledger.session import run_in_parallel, create_metadata_df
from oddsledger.sources import storage
from oddsledger.sources.commits import DATA_FILE_SUFFIXES, REPLACED_FOLDER
from oddsledger.sources.layout import list_invalid_month_folders
from oddsledger.sources.monthly import MonthlyTable


def _states(table: MonthlyTable) -> Iterator[tuple]:
    staged_counts = {
        p: row_count
        for staged in table.staged()
        for p, row_count in staged.waiting().items()
    }
    for period, month in table.months():
        file_sizes = month.data_files(*DATA_FILE_SUFFIXES)
        if period in staged_counts:
            state, row_count = "staged", staged_counts.pop(period)
        elif (row_count := month.marked_rows()) is not None:
            state = "complete"
        else:
            state = (
                "partial"
                if month.is_partial() or month.lacks_manifested_file()
                else "unmarked"
            )
        yield period, state, row_count, len(file_sizes), sum(file_sizes.values())
    for period, row_count in staged_counts.items():
        yield period, "staged", row_count, 0, 0


def get_month_states(
    spark: SparkSession, folder: str, table: str | None = None
) -> DataFrame:
    """Return the state of each month of an export or a venue's release, without opening data files.

    A month is ``complete``; ``staged``, if fully written and awaiting ``commit_staged``;
    ``partial``, if a recorded file is missing or truncated; or ``unmarked``, as left by other
    writers. Months from other writers are checked against their manifests instead of a commit
    record. Only the first two states have a ``row_count``. File counts and sizes cover only the
    month's own folder.
    """

    def inspect_table(name: str) -> list[tuple]:
        return [
            (name, *state)
            for state in _states(MonthlyTable.parquet(spark, folder, name))
        ]

    return create_metadata_df(
        spark,
        [
            state
            for states in run_in_parallel(
                spark, inspect_table, resolve_table_names(table)
            )
            for state in states
        ],
        """table_name string, period string, state string, row_count bigint, file_count bigint,
        size_bytes bigint""",
    )


def commit_staged(
    spark: SparkSession, folder: str, table: str | None = None
) -> DataFrame:
    """Commit the months staged by interrupted runs, then return the result of ``get_month_states``.

    Each ledger records its format and layout, so the interrupted job's settings are not needed.
    """
    tables = [
        MonthlyTable.parquet(spark, folder, name) for name in resolve_table_names(table)
    ]
    run_in_parallel(spark, MonthlyTable.recover, tables)
    return get_month_states(spark, folder, table)


def find_untracked_folders(spark: SparkSession, folder: str) -> DataFrame:
    """List the folders of an export or release that no job reads and no manifest or ID covers.

    Check this before distributing a release. A ``stray`` folder is not named after a valid month,
    ``staged`` months are awaiting commit, an ``abandoned`` folder is staging output left by an
    interrupted run, and ``replaced`` files were superseded by newer ones. The last two kinds are
    safe to delete while no job is writing. The library leaves that cleanup to the user.
    """
    root, kind_by_uri = storage.qualify_path(spark, folder), {}
    for name in PUBLISHED_TABLES:
        table = MonthlyTable.parquet(spark, root, name)
        kind_by_uri |= dict.fromkeys(list_invalid_month_folders(table.folder), "stray")
        kind_by_uri |= dict.fromkeys(
            storage.StagingFolder.left_under(root, name), "abandoned"
        )
        kind_by_uri |= {staged.uri: "staged" for staged in table.staged()}
    if storage.exists(replaced_uri := f"{root}/{REPLACED_FOLDER}"):
        kind_by_uri[replaced_uri] = "replaced"
    rows = [(uri.removeprefix(f"{root}/"), kind) for uri, kind in kind_by_uri.items()]
    return create_metadata_df(spark, rows, "folder string, kind string")
