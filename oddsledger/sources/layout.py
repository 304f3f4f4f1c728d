"""Monthly partition folder layout, shared by all readers and writers.

A partition is either Hive-style ``year=YYYY/month=MM`` or, in the *plain* layout, ``YYYY/MM``.
Years that do not fit four digits are signed, as in ISO 8601. A timestamp given in milliseconds thus
maps to a folder such as ``+56974/03``, which is read, listed in manifests and audited like any
other partition. Folders that match neither layout are invalid.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    get,
    left,
    length,
    lit,
    right,
    split,
    substring_index,
)

from oddsledger.functions.dates import YEAR_PATTERN, is_period, year_and_month
from oddsledger.schemas import PUBLISHED_TABLES
from oddsledger.sources import storage

MANIFEST_NAME = "_manifest.json"
# Compatible with both Python and Java regex syntax. Captures the year and the month.
MONTH_FOLDER_PATTERN = rf"(?:year=)?({YEAR_PATTERN})/(?:month=)?([0-9]{{2}})"


def validate_period(period: str | None) -> None:
    if period is not None and not is_period(period):
        raise ValueError(f"a month is written YYYY-MM, not {period!r}")


def month_folder_path(period: str, plain: bool = False) -> str:
    """Return a month's partition path, relative to the table root."""
    return ("{}/{}" if plain else "year={}/month={}").format(*period.rsplit("-", 1))


def period_of_folder(folder: str) -> str | None:
    """Parse the period from a relative partition path, or return None if the path is invalid."""
    match = re.fullmatch(MONTH_FOLDER_PATTERN, folder)
    return match and "-".join(match.groups())


def _folders(table_uri: str) -> list[tuple[str | None, str]]:
    return [
        (period_of_folder(f"{year}/{month}"), f"{table_uri}/{year}/{month}")
        for year in storage.list_folder_names(table_uri)
        for month in storage.list_folder_names(f"{table_uri}/{year}")
    ]


def list_month_folders(table_uri: str) -> list[tuple[str, str]]:
    """Return ``(period, uri)`` for each month partition of a table, in chronological order."""
    months = [(period, folder) for period, folder in _folders(table_uri) if period]
    return sorted(months, key=lambda month: year_and_month(month[0]))


def list_invalid_month_folders(table_uri: str) -> list[str]:
    """Return the folders at partition depth whose paths do not parse as a month."""
    return [folder for period, folder in _folders(table_uri) if not period]


def is_plain(table_uri: str, default: bool = False) -> bool:
    """Return whether a table uses the plain layout, or ``default`` if it has no year folders."""
    names = storage.list_folder_names(table_uri)
    years = [name for name in names if re.fullmatch(f"(year=)?{YEAR_PATTERN}", name)]
    return any("=" not in name for name in years) if years else default


def is_plain_release(release_uri: str) -> bool:
    """Return whether any table of a release or export is plain. If so, new tables should be too."""
    return any(is_plain(f"{release_uri}/{table}") for table in PUBLISHED_TABLES)


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Replace ``period`` with the ``year`` and ``month`` partition columns."""
    year = left("period", length("period") - 3)
    month = right("period", lit(2))
    return df.withColumns({"year": year, "month": month}).drop("period")


def period_from_partitions() -> Column:
    return concat_ws("-", "year", "month").alias("period")


def period_from_file_path(path_col: str = "_metadata.file_path") -> Column:
    """Derive ``period`` from a file path column, by default the row's source file."""
    segments = split(substring_index(path_col, "/", -3), "/")
    year, month = (substring_index(get(segments, level), "=", -1) for level in (0, 1))
    return concat_ws("-", year, month).alias("period")
