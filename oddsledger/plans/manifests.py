"""Fingerprint releases: a checksummed manifest per month and one content hash per release."""

import json
import logging
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat_ws,
    explode,
    from_json,
    lit,
)

from oddsledger.config import DEFAULT_CONFIG, ReleaseConfig
from oddsledger.functions.batches import Batches
from oddsledger.functions.json_text import encode_json
from oddsledger.operators.manifests import (
    UNREADABLE_ROW_COUNT,
    build_manifests,
    lost_files,
    release_snapshots,
)
from oddsledger.schemas import PUBLISHED_TABLES
from oddsledger.session import checkpoint, create_metadata_df
from oddsledger.sources.commits import FILE_INDEX_NAME, IncompleteMonthError
from oddsledger.sources.file_tree import (
    TreeLike,
    as_tree,
    data_files,
    build_file_inventory,
    list_tree,
    read_manifest_texts,
    list_releases,
)
from oddsledger.sources.layout import MANIFEST_NAME
from oddsledger.sources.storage import (
    exists,
    list_folder_names,
    qualify_path,
    read_bytes,
    utc_timestamp,
    write_bytes,
)

ALL = "all"
EMPTY_RELEASE = {
    "snapshot_id": "(no files)",
    "partition_count": 0,
    "file_count": 0,
    "total_rows": 0,
}

logger = logging.getLogger(__name__)


def _manifest_matches(text: bytes, manifest: dict) -> bool:
    try:
        stored = json.loads(text)
    except ValueError:
        return False
    ignored_fields = {"created_at": None}
    return (
        isinstance(stored, dict)
        and stored | ignored_fields == manifest | ignored_fields
    )


def _write_manifest_file(path: str, text: str, replace: bool) -> str:
    """Write the manifest if it is missing or, with ``replace``, differs; return the stored text."""
    manifest = json.loads(text)
    if not exists(path) or (
        replace and not _manifest_matches(read_bytes(path), manifest)
    ):
        write_bytes(path, json.dumps(manifest, indent=2).encode())
    return read_bytes(path).decode(errors="replace")


def store_manifests(
    inventory: DataFrame,
    root: str,
    config: ReleaseConfig = DEFAULT_CONFIG,
    dry_run: bool = False,
    replace: bool = True,
) -> DataFrame:
    """Write a manifest per inventory month on the executors, and return the stored manifests.

    Without ``replace``, existing manifests are preserved as a record of the original contents.
    """
    root = qualify_path(inventory.sparkSession, root)
    manifests = build_manifests(inventory, config, utc_timestamp())

    def write_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _write_manifest_file(
                    f"{root}/{row['folder']}/{MANIFEST_NAME}", row["text"], replace
                )
                for row in batch.to_pylist()
            ]
            yield pa.record_batch({"text": pa.array(texts, pa.string())})

    if dry_run:
        manifests = checkpoint(manifests)
    else:
        texts = manifests.select("folder", encode_json(col("manifest")).alias("text"))
        stored = checkpoint(texts.mapInArrow(write_batches, "text string"))
        parsed = from_json("text", manifests.schema["manifest"].dataType)
        manifests = stored.select(parsed.alias("manifest"))
    return manifests.select("manifest.*").select(
        "venue",
        col("table").alias("table_name"),
        "period",
        "snapshot_id",
        "schema_version",
        "created_at",
        "files",
        "total_row_count",
    )


class ManifestRunResult(NamedTuple):
    """A run's monthly manifests and its totals from ``compute_selection_totals``."""

    manifests: DataFrame
    totals: DataFrame


def compute_selection_totals(
    inventory: DataFrame,
    venues: DataFrame,
    table: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Return snapshot ids and totals per venue, table and month for the selection, with rollups.

    "all" marks a rollup across tables or months. A snapshot id is a hash of the sorted file hashes.
    """
    key_cols = ["release", "table_name", "period"]

    def rollup_levels(column: str, selected: str | None) -> Column:
        return explode(array(column) if selected else array(column, lit(ALL)))

    exploded = inventory.withColumn("of_table", rollup_levels("table_name", table))
    exploded = exploded.withColumn("of_month", rollup_levels("period", month))
    snapshots = release_snapshots(
        exploded, concat_ws("/", "release", "of_table", "of_month")
    )
    venue_periods = venues.withColumn("period", lit(month or ALL))
    tables = explode(lit([table] if table else [*PUBLISHED_TABLES, ALL]))
    return (
        venue_periods.union(inventory.select("release", "period"))
        .distinct()
        .withColumn("table_name", tables)
        .join(snapshots, concat_ws("/", *key_cols) == col("scope"), "left")
        .fillna(EMPTY_RELEASE)
        .select(*key_cols, "partition_count", "total_rows", "snapshot_id")
        .withColumnRenamed("release", "venue")
    )


def write_manifests(
    spark: SparkSession,
    root: str,
    table: str | None = None,
    month: str | None = None,
    dry_run: bool = False,
    config: ReleaseConfig = DEFAULT_CONFIG,
) -> ManifestRunResult:
    """Write a manifest into every monthly partition of the releases under ``root``.

    ``table`` and ``month`` filter the run, and ``dry_run`` returns the same results without
    writing. Unreadable files are logged and get a row count of -1. If a committed file is missing
    or truncated, ``IncompleteMonthError`` is raised before anything is written, because a new
    manifest would hide the data loss.
    """
    tree = list_tree(spark, root, table=table, month=month)
    inventory = checkpoint(build_file_inventory(data_files(tree)))
    if lost_file := lost_files(
        inventory, read_manifest_texts(tree, FILE_INDEX_NAME)
    ).first():
        raise IncompleteMonthError("{} {} {}: {} is missing or cut".format(*lost_file))
    manifests = store_manifests(inventory, root, config, dry_run)
    if corrupt_count := manifests.filter(
        array_contains("files.row_count", UNREADABLE_ROW_COUNT)
    ).count():
        logger.warning(
            "%d month folders hold unreadable files, listed with -1 rows", corrupt_count
        )
    venues = create_metadata_df(
        spark, zip(list_folder_names(qualify_path(spark, root))), "release string"
    )
    return ManifestRunResult(
        manifests, compute_selection_totals(inventory, venues, table, month)
    )


def release_snapshot(spark: SparkSession, tree: TreeLike) -> DataFrame:
    """Return each release's totals and content hash, which is independent of file names."""
    files = as_tree(spark, tree, "staged_files")
    snapshots = release_snapshots(
        checkpoint(build_file_inventory(data_files(files))), col("release")
    )
    return (
        list_releases(files)
        .toDF("scope")
        .join(snapshots, "scope", "left")
        .fillna(EMPTY_RELEASE)
        .withColumnRenamed("scope", "venue")
    )
