"""Rebuild corrupt releases in a new location, leaving the original files unmodified."""

import ast
import json
import logging
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    lit,
    when,
)

from oddsledger.config import DEFAULT_CONFIG, ReleaseConfig
from oddsledger.functions.labels import any_of
from oddsledger.operators.checks import total
from oddsledger.operators.manifests import release_snapshots, verify_manifests
from oddsledger.operators.relational import union_with_label
from oddsledger.operators.trades import dedupe_trades, event_key
from oddsledger.plans.manifests import store_manifests
from oddsledger.plans.publish import RELEASE_FILE
from oddsledger.plans.release_audits import is_invalid_json, own_month
from oddsledger.schemas import NESTED_TYPES, PUBLISHED_TABLES
from oddsledger.session import run_in_parallel, new_scratch_folder, materialize
from oddsledger.sources.file_tree import (
    FOLDER_KEY,
    TreeLike,
    as_tree,
    data_files,
    list_tree,
    read_manifest_texts,
    read_files,
    split_inventory_and_rows,
)
from oddsledger.sources.layout import with_partition_columns
from oddsledger.sources.monthly import MAX_ROWS_PER_FILE
from oddsledger.sources.storage import (
    StagingFolder,
    list_folder_names,
    move_folder,
    qualify_path,
    write_json,
)

_PYTHON_TO_JSON_LITERALS = {"True": "true", "False": "false", "None": "null"}
_ESCAPE_PATTERN = r"\\(?:[\\'nrt]|x[0-9a-f]{2}|u[0-9a-f]{4}|U[0-9a-f]{8})"
_PYTHON_TOKEN_PATTERN = re.compile(
    rf"""(?P<text>'(?:[^'\\\n\r]|{_ESCAPE_PATTERN})*+'|"(?:[^"\\\n\r]|{_ESCAPE_PATTERN})*+")
    |True|False|None|[0-9][0-9.]*(?:e[+-][0-9]+)?|[-\[\]{{}},:\ \t\n\r]|(?P<other>.)""",
    re.VERBOSE,
)
# Columns read back to validate the output: JSON values, month partition and trade event key.
_VALIDATED_COLUMNS = (
    *NESTED_TYPES,
    *("created_at", "observed_at", "resolved_at"),
    *("external_trade_id", "trade_id"),
)

logger = logging.getLogger(__name__)


def _to_json_token(token: re.Match) -> str:
    if token["text"]:
        return json.dumps(ast.literal_eval(token["text"]))
    if token["other"]:
        raise ValueError(f"Python prints no {token['other']!r} here")
    return _PYTHON_TO_JSON_LITERALS.get(token[0], token[0])


def _reject_duplicate_keys(pairs: list[tuple]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("Python prints no key twice")
    return members


def python_literal_as_json(text: str) -> str | None:
    """Convert the Python ``repr`` of a dict or list to JSON, or return None for any other text.

    Python's parser also accepts syntax that should be rejected here, such as comments, tuples or
    ``0x10``. The text is therefore translated token by token, allowing only ``repr`` tokens, and
    the result must be strict JSON.
    """
    try:
        value = json.loads(
            _PYTHON_TOKEN_PATTERN.sub(_to_json_token, text),
            object_pairs_hook=_reject_duplicate_keys,
        )
        encoded = json.dumps(value, allow_nan=False, separators=(",", ":"))
    except (ValueError, SyntaxError, RecursionError):
        return None
    return encoded if isinstance(value, dict | list) else None


def _repair_json_array(values: pa.Array) -> pa.Array:
    """Repair a batch, parsing each distinct value once since an instrument's rows repeat values."""
    encoded = values.dictionary_encode()
    repaired = pa.array(
        map(python_literal_as_json, encoded.dictionary.to_pylist()), pa.string()
    )
    return repaired.take(encoded.indices)


def _repair_rows(rows: DataFrame) -> DataFrame:
    """Repair the JSON columns, and add ``own_period`` and counts of repaired and lost values."""
    invalid_flags = {name: col(f"broken_{name}") for name in NESTED_TYPES}
    repair_udf = arrow_udf(_repair_json_array, "string")
    flagged_df = rows.withColumns(
        {f"broken_{name}": is_invalid_json(col(name)) for name in invalid_flags}
    )
    repaired_df = flagged_df.withColumns(
        {
            name: when(is_invalid, repair_udf(when(is_invalid, col(name)))).otherwise(
                col(name)
            )
            for name, is_invalid in invalid_flags.items()
        }
    )
    invalid_count = sum(is_invalid.cast("int") for is_invalid in invalid_flags.values())
    lost_count = sum(
        (invalid_flags[name] & col(name).isNull()).cast("int") for name in invalid_flags
    )
    expected_period = coalesce(own_month(), "period")
    repair_columns = {
        "repaired_values": invalid_count - lost_count,
        "lost_values": lost_count,
        "own_period": expected_period,
    }
    return repaired_df.withColumns(repair_columns)


def _report_losses(inventory_df: DataFrame, rows: DataFrame, folder: str) -> None:
    unreadable_df = inventory_df.filter("row_count IS NULL").select(
        "path", lit(1).alias("count")
    )
    nulled_df = (
        rows.filter("lost_values > 0")
        .groupBy("path")
        .agg(F.sum("lost_values").alias("count"))
    )
    losses_df = union_with_label(
        "problem", {"unreadable file": unreadable_df, "value set to null": nulled_df}
    )
    for problem, count in (
        materialize(losses_df, folder).groupBy("problem").sum("count").collect()
    ):
        logger.warning("%s: %d times, listed in %s", problem, count, folder)


def _write_table(rows: DataFrame, table: str, out: str) -> None:
    """Stage one table for all releases in a single job, then move each partition to its release."""
    spec = PUBLISHED_TABLES[table]
    staging = StagingFolder(out, table)
    table_df = rows.filter(col("table_name") == table).withColumn(
        "period", col("own_period")
    )
    deduped_df = (
        dedupe_trades(table_df, within=["release"]) if table == "trades" else table_df
    )
    # Hex-encode the venue name so that it is always a safe partition value.
    output_df = with_partition_columns(
        deduped_df.select(*spec.columns, "period", F.hex("release").alias("of"))
    )
    partition_columns = ["of", "year", "month"]
    sort_columns = [*partition_columns, *map(asc_nulls_last, spec.order)]
    writer = (
        output_df.hint("rebalance", *partition_columns)
        .sortWithinPartitions(*sort_columns)
        .write
    )
    writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(
        staging.uri, partitionBy=partition_columns, compression="snappy"
    )
    for name in list_folder_names(staging.uri):
        venue = bytes.fromhex(name.removeprefix("of=")).decode()
        move_folder(f"{staging.uri}/{name}", f"{out}/{venue}/{table}")
    staging.discard()


def _reconcile_row_counts(rows: DataFrame, new_inventory_df: DataFrame) -> DataFrame:
    """Return each month's expected changes from the input rows, and the ``row_count`` written."""
    is_moved = col("own_period") != col("period")
    before_df = rows.groupBy(*FOLDER_KEY).agg(
        F.count("*").alias("rows_before"),
        F.sum("repaired_values").alias("repaired_values"),
        count_if(is_moved).alias("moved_out"),
    )
    is_trade = col("table_name") == "trades"
    reassigned_df = rows.withColumns({"moves": is_moved, "period": col("own_period")})
    events_df = reassigned_df.groupBy(*FOLDER_KEY, when(is_trade, event_key())).agg(
        count_if("moves").alias("moved_in"), (F.count("*") - 1).alias("surplus")
    )
    after_df = events_df.groupBy(*FOLDER_KEY).agg(
        F.sum("moved_in").alias("moved_in"),
        F.sum(when(is_trade, col("surplus"))).alias("duplicate_rows"),
    )
    written_df = new_inventory_df.groupBy(*FOLDER_KEY).agg(
        total("row_count").alias("row_count")
    )
    return (
        before_df.join(after_df, FOLDER_KEY, "full")
        .join(written_df, FOLDER_KEY, "full")
        .fillna(0)
    )


def _validate_repair(
    inventory_df: DataFrame,
    rows: DataFrame,
    manifests: DataFrame,
    reconciliation_df: DataFrame,
) -> None:
    expected_count_expr = "rows_before - moved_out + moved_in - duplicate_rows"
    event_counts_df = (
        rows.filter("table_name = 'trades'").groupBy(*FOLDER_KEY, "event").count()
    )
    violations = {
        "a wrong manifest": verify_manifests(inventory_df, manifests).filter(
            "NOT passed"
        ),
        "an unreadable file": inventory_df.filter("row_count IS NULL"),
        "invalid JSON or a misfiled row": rows.filter("is_faulty"),
        "a repeated trade": event_counts_df.filter("count > 1"),
        "lost or gained rows": reconciliation_df.filter(
            f"row_count <> {expected_count_expr}"
        ),
    }
    failed_folders = {
        reason: df.select(*FOLDER_KEY) for reason, df in violations.items()
    }
    if failure := union_with_label("fault", failed_folders).first():
        raise OSError(f"the repaired {' '.join(failure[1:])} has {failure.fault}")


def _finalize_releases(
    spark: SparkSession, input_df: DataFrame, out: str, config: ReleaseConfig
) -> DataFrame:
    """Write the manifests and validate the output, then write release IDs only if it passes."""
    invalid_conditions = [
        own_month() != col("period"),
        *[is_invalid_json(col(c)) for c in NESTED_TYPES],
    ]
    written_df = read_files(data_files(list_tree(spark, out)), _VALIDATED_COLUMNS)
    flagged_df = written_df.withColumns(
        {"is_faulty": any_of(invalid_conditions), "event": event_key()}
    )
    inventory_df, rows = split_inventory_and_rows(flagged_df, ["is_faulty", "event"])
    store_manifests(inventory_df, out, config)
    reconciliation_df = materialize(_reconcile_row_counts(input_df, inventory_df))
    _validate_repair(
        inventory_df,
        rows,
        materialize(read_manifest_texts(list_tree(spark, out))),
        reconciliation_df,
    )

    def write_release_ids(snapshots: Iterable[Row]) -> None:
        for snapshot in map(Row.asDict, snapshots):
            write_json(f"{out}/{snapshot.pop('scope')}/{RELEASE_FILE}", snapshot)

    release_snapshots(inventory_df, col("release")).foreachPartition(write_release_ids)
    return reconciliation_df


def repair_release(
    spark: SparkSession,
    tree: TreeLike,
    out: str | None = None,
    losses_out: str | None = None,
    config: ReleaseConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rebuild all releases in ``tree`` in the new folder ``out``; return a monthly reconciliation.

    Nested values stored as Python literals are converted to JSON, and other invalid ones are set to
    null. Rows are moved to the correct month partition, where trades are deduplicated by event,
    keeping the earliest received. Nothing else changes. Unreadable files and files with lost values
    are logged and listed in ``losses_out``. The job fails if the row count written for a month
    differs from the expected count.
    """
    out = qualify_path(spark, out or new_scratch_folder(spark, "repaired"))
    if list_folder_names(out):
        raise FileExistsError(f"{out} already holds a release")
    repaired_df = _repair_rows(
        read_files(data_files(as_tree(spark, tree, "mirror_files")))
    )
    published_columns = {
        name for table in PUBLISHED_TABLES.values() for name in table.columns
    }
    repair_columns = "repaired_values", "lost_values", "own_period"
    old_inventory_df, rows = split_inventory_and_rows(
        repaired_df, [*published_columns, *repair_columns]
    )
    _report_losses(
        old_inventory_df, rows, losses_out or new_scratch_folder(spark, "losses")
    )
    run_in_parallel(
        spark, lambda table: _write_table(rows, table, out), PUBLISHED_TABLES
    )
    return _finalize_releases(spark, rows, out, config).withColumnRenamed(
        "release", "venue"
    )
