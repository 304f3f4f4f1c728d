"""Release trees as DataFrames of files, for jobs that must handle corrupt or malformed input.

A tree has one row per file, with its ``path`` (``VENUE/TABLE/YYYY/MM/NAME``) and either its storage
``location`` or, for a tree packed into a table, its ``content``. Tasks open the files with Arrow,
because Spark's reader can neither report a corrupt file nor tolerate a column type mismatch.
"""

import hashlib
import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    regexp_extract,
    substring_index,
    try_validate_utf8,
)

from oddsledger.functions.batches import Batches, iter_rows
from oddsledger.functions.numbers import finite_or_null
from oddsledger.schemas import (
    ARROW_TYPES,
    PUBLISHED_TABLES,
    to_arrow_schema,
    resolve_table_names,
    parse_columns,
    to_ddl,
)
from oddsledger.session import (
    create_metadata_df,
    repartition_by_keys,
    materialize,
    tune_joins,
)
from oddsledger.sources.layout import (
    MANIFEST_NAME,
    MONTH_FOLDER_PATTERN,
    validate_period,
    month_folder_path,
    list_month_folders,
    period_from_file_path,
)
from oddsledger.sources.storage import (
    list_file_names,
    list_folder_names,
    open_file,
    qualify_path,
    read_bytes,
)

# ``release`` is the venue parsed from a file's path, as opposed to the ``venue`` stored in its rows.
FOLDER_KEY = ["release", "table_name", "period"]

_MONTH_FILE_PATTERN = (
    rf"^[^/]+/({'|'.join(PUBLISHED_TABLES)})/{MONTH_FOLDER_PATTERN}/[^/]+\z"
)
_FILE_COLUMNS = dict.fromkeys([*FOLDER_KEY, "path"], "string")
_PUBLISHED_COLUMNS = {
    name: dtype
    for table in PUBLISHED_TABLES.values()
    for name, dtype in table.columns.items()
}
_TYPE_NAMES = {str(arrow_type): name for name, arrow_type in ARROW_TYPES.items()} | {
    "large_string": "string",
    "string_view": "string",
}
_HASH_BLOCK_BYTES = 4 << 20
_BATCH_ROWS = 65_536
_MIN_CONCAT_ROWS = _BATCH_ROWS // 8
# Maximum size of the decoded rows that a task buffers while it validates a file.
_MAX_BUFFERED_BYTES = 512 << 20
_FILE_STATS_COLUMNS = parse_columns(
    "sha256 string, size_bytes bigint, row_count bigint"
)
_COLUMN_LIST_FIELD = pa.field(
    "columns", pa.list_(pa.struct({"name": pa.string(), "type": pa.string()}))
)
_FILE_STATS_DDL = (
    f"{to_ddl(_FILE_STATS_COLUMNS)}, columns array<struct<name string, type string>>"
)
_FILE_STATS_SCHEMA = to_arrow_schema(_FILE_COLUMNS | _FILE_STATS_COLUMNS).append(
    _COLUMN_LIST_FIELD
)

TreeLike = str | DataFrame


def list_tree(
    spark: SparkSession,
    root: str,
    venue: str | None = None,
    table: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """List the files in the month folders of the releases under ``root``.

    The listing runs on executors and can be restricted to one venue, table or month.
    """
    validate_period(month)
    root = qualify_path(spark, root)
    venues = list_folder_names(root) if venue is None else [venue]
    folders = [
        (f"{root}/{name}/{table_name}",)
        for table_name in resolve_table_names(table)
        for name in venues
    ]
    columns = parse_columns("path string, location string")
    schema = to_arrow_schema(columns)

    def list_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entry in iter_rows(batches):
            for period, folder in list_month_folders(entry["folder"]):
                if month in (None, period):
                    locations = [f"{folder}/{name}" for name in list_file_names(folder)]
                    paths = [
                        location.removeprefix(f"{root}/") for location in locations
                    ]
                    yield pa.record_batch([paths, locations], schema=schema)

    files_df = create_metadata_df(spark, folders, "folder string").mapInArrow(
        list_files, to_ddl(columns)
    )
    # Each row represents an entire file, so balance partitions by row count rather than by bytes.
    return repartition_by_keys(files_df, "path")


def as_tree(spark: SparkSession, tree: TreeLike, packed_name: str) -> DataFrame:
    """Return ``tree`` if it is a DataFrame, or read the table ``packed_name`` from that folder."""
    tune_joins(spark)
    if isinstance(tree, DataFrame):
        return tree
    reader = spark.read.schema("path string, content binary")
    packed_df = reader.parquet(f"{tree}/{packed_name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        packed_df.repartition(parallelism, "path")
        if packed_df.rdd.getNumPartitions() < parallelism
        else packed_df
    )


def list_releases(files_df: DataFrame) -> DataFrame:
    return files_df.select(substring_index("path", "/", 1).alias("release")).distinct()


def filter_month_files(
    files_df: DataFrame, table: str | None = None, month: str | None = None
) -> DataFrame:
    """Keep files directly inside month folders; add ``release``, ``table_name`` and ``period``."""
    validate_period(month)
    # Unlike the regex below, these predicates are pushed down to the scan of a packed tree.
    path = col("path")
    if table is not None:
        files_df = files_df.filter(path.contains(f"/{table}/"))
    if month is not None:
        hive_path = month_folder_path(month)
        plain_path = month_folder_path(month, plain=True)
        files_df = files_df.filter(path.contains(plain_path) | path.contains(hive_path))
    month_files_df = files_df.withColumns(
        {
            "release": substring_index("path", "/", 1),
            "table_name": regexp_extract("path", _MONTH_FILE_PATTERN, 1),
            "period": period_from_file_path("path"),
        }
    ).filter(col("table_name").isin(resolve_table_names(table)))
    return (
        month_files_df
        if month is None
        else month_files_df.filter(col("period") == month)
    )


def data_files(
    files_df: DataFrame, table: str | None = None, month: str | None = None
) -> DataFrame:
    """Select the Parquet files, optionally for one table or month, without opening them."""
    return filter_month_files(
        files_df.filter(col("path").endswith(".parquet")), table, month
    )


def read_manifest_texts(
    files_df: DataFrame, file_name: str = MANIFEST_NAME
) -> DataFrame:
    """Read each month's manifest, or another sidecar file, as ``text`` (null if not valid UTF-8)."""
    manifests_df = filter_month_files(
        files_df.filter(col("path").endswith(f"/{file_name}"))
    )
    if "content" not in files_df.columns:
        columns = _FILE_COLUMNS | {"content": "binary"}
        schema = to_arrow_schema(columns)

        def load_contents(batches: Batches) -> Iterator[pa.RecordBatch]:
            for file in iter_rows(batches):
                record = file | {"content": read_bytes(file["location"])}
                yield pa.RecordBatch.from_pylist([record], schema)

        manifests_df = manifests_df.mapInArrow(load_contents, to_ddl(columns))
    text = try_validate_utf8(col("content").cast("string"))
    return manifests_df.select(*FOLDER_KEY, text.alias("text"))


def build_file_inventory(files_df: DataFrame, decode_pages: bool = True) -> DataFrame:
    """Return ``name``, ``sha256``, ``size_bytes``, ``row_count`` and ``columns`` for each file.

    ``files_df`` comes from ``data_files``. The last two columns are null unless the file is valid
    Parquet; if ``decode_pages`` is False, only the footer is validated. Files are streamed
    regardless of size.
    """
    schema = to_arrow_schema(_FILE_COLUMNS | _FILE_STATS_COLUMNS).append(
        _COLUMN_LIST_FIELD
    )

    def get_file_stats(file: dict) -> dict:
        with _open(file) as stream:
            return _collect_file_stats(
                file, stream, _open_valid_parquet(stream, file["path"], decode_pages)
            )

    def describe_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(get_file_stats, iter_rows([batch]))), schema
            )

    return _with_file_name(
        files_df.mapInArrow(
            describe_files, f"{to_ddl(_FILE_COLUMNS)}, {_FILE_STATS_DDL}"
        )
    )


def read_files(
    files_df: DataFrame, column_names: Sequence[str] = tuple(_PUBLISHED_COLUMNS)
) -> DataFrame:
    """Read the data rows and inventory of ``data_files`` into one DataFrame, in a single pass.

    A data row has its file's path and folder key plus the requested published columns; a column
    that is missing or has the wrong type is read as null. Each file also adds an inventory row with
    its ``sha256`` and other statistics. An unreadable file produces only that row.
    """
    requested_columns = {name: _PUBLISHED_COLUMNS[name] for name in column_names}
    schema = to_arrow_schema(
        _FILE_COLUMNS | requested_columns | _FILE_STATS_COLUMNS
    ).append(_COLUMN_LIST_FIELD)
    columns_by_table = {
        name: {
            column: dtype
            for column, dtype in requested_columns.items()
            if column in table.columns
        }
        for name, table in PUBLISHED_TABLES.items()
    }
    schemas_by_table = {
        name: to_arrow_schema(_FILE_COLUMNS | columns)
        for name, columns in columns_by_table.items()
    }

    def decode_files(batches: Batches) -> Iterator[pa.RecordBatch]:
        decoded_batches = (
            file_batch
            for file in iter_rows(batches)
            for file_batch in _iter_file_batches(
                file,
                schemas_by_table[file["table_name"]],
                columns_by_table[file["table_name"]],
            )
        )
        # Each column of a batch has a fixed overhead, so concatenate batches from small files
        # before padding them with the other tables' columns.
        for batch in _concat_batches_by_schema(decoded_batches):
            yield _fill_missing_columns(
                dict(zip(batch.schema.names, batch.columns)), batch.num_rows, schema
            )

    finite_doubles = {
        name: finite_or_null(col(name))
        for name, dtype in requested_columns.items()
        if dtype == "double"
    }
    decoded_df = files_df.mapInArrow(
        decode_files, f"{to_ddl(_FILE_COLUMNS | requested_columns)}, {_FILE_STATS_DDL}"
    )
    return decoded_df.withColumns(finite_doubles)


def split_inventory_and_rows(
    decoded_df: DataFrame, row_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``read_files`` output; return the inventory and the rows with ``row_columns``."""
    combined_df = materialize(
        decoded_df.select(*_FILE_COLUMNS, *row_columns, *_FILE_STATS_COLUMNS, "columns")
    )
    inventory_df = combined_df.filter(is_inventory_row()).drop(*row_columns)
    return _with_file_name(inventory_df), combined_df.filter(
        ~is_inventory_row()
    ).select(*_FILE_COLUMNS, *row_columns)


def is_inventory_row() -> Column:
    return col("sha256").isNotNull()


def read_rows(
    files_df: DataFrame, column_names: Sequence[str] = tuple(_PUBLISHED_COLUMNS)
) -> DataFrame:
    """Return only the data rows from ``read_files``."""
    return (
        read_files(files_df, column_names)
        .filter(~is_inventory_row())
        .select(*_FILE_COLUMNS, *column_names)
    )


def _with_file_name(inventory_df: DataFrame) -> DataFrame:
    return inventory_df.withColumn("name", substring_index("path", "/", -1))


def _open(file: dict) -> pa.NativeFile:
    return (
        pa.BufferReader(file["content"])
        if "content" in file
        else open_file(file["location"])
    )


def _iter_parquet_batches(
    parquet_file: pq.ParquetFile, column_names: list[str] | None = None
) -> Batches:
    return parquet_file.iter_batches(
        _BATCH_ROWS, columns=column_names, use_threads=False
    )


def _open_valid_parquet(
    stream: pa.NativeFile,
    path: str,
    decode_pages: bool = True,
    on_batch: Callable[[pa.RecordBatch], None] = lambda _: None,
) -> pq.ParquetFile | None:
    """Open a Parquet file, or return None if it is corrupt. Storage errors still fail the task."""
    try:
        parquet_file, row_count = pq.ParquetFile(stream), 0
        if not decode_pages:
            return parquet_file
        for batch in _iter_parquet_batches(parquet_file):
            row_count += batch.num_rows
            on_batch(batch)
        if row_count == parquet_file.metadata.num_rows:
            return parquet_file
    except (ValueError, NotImplementedError, OSError):
        # Arrow also reports corrupt pages as I/O errors. Reading the raw bytes raises again only if
        # the storage itself is failing.
        _sha256(stream)
    logging.getLogger(__name__).warning(
        "%s is not whole Parquet; its rows are left out", path
    )
    return None


def _sha256(stream: pa.NativeFile) -> str:
    digest = hashlib.sha256()
    stream.seek(0)
    while block := stream.read(_HASH_BLOCK_BYTES):
        digest.update(block)
    return digest.hexdigest()


def _type_name(dtype: pa.DataType) -> str:
    arrow_name = str(dtype.value_type if pa.types.is_dictionary(dtype) else dtype)
    return _TYPE_NAMES.get(arrow_name, arrow_name)


def _collect_file_stats(
    file: dict, stream: pa.NativeFile, parquet_file: pq.ParquetFile | None
) -> dict:
    stats = {name: file[name] for name in _FILE_COLUMNS}
    stats |= {"sha256": _sha256(stream), "size_bytes": stream.size()}
    if parquet_file is not None:
        stats["row_count"] = parquet_file.metadata.num_rows
        stats["columns"] = [
            (field.name, _type_name(field.type)) for field in parquet_file.schema_arrow
        ]
    return stats


def _get_compatible_columns(
    file_schema: pa.Schema, requested_columns: dict[str, str]
) -> list[str]:
    matching_names = [
        field.name
        for field in file_schema
        if requested_columns.get(field.name) == _type_name(field.type)
    ]
    return [
        name
        for name in matching_names
        if len(file_schema.get_all_field_indices(name)) == 1
    ]


def _fill_missing_columns(
    arrays_by_name: dict[str, pa.Array], num_rows: int, schema: pa.Schema
) -> pa.RecordBatch:
    """Build a batch that conforms to ``schema``, filling missing columns with nulls."""
    arrays = [
        arrays_by_name.get(field.name) or pa.nulls(num_rows, field.type)
        for field in schema
    ]
    return pa.record_batch(arrays, schema=schema)


def _concat_batches_by_schema(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Concatenate batches with the same columns, flushing once ``_MIN_CONCAT_ROWS`` are pending."""
    pending, row_count = defaultdict(list), 0
    for batch in batches:
        pending[tuple(batch.schema.names)].append(batch)
        row_count += batch.num_rows
        if row_count >= _MIN_CONCAT_ROWS:
            yield from map(pa.concat_batches, pending.values())
            pending, row_count = defaultdict(list), 0
    yield from map(pa.concat_batches, pending.values())


def _iter_file_batches(
    file: dict, schema: pa.Schema, requested_columns: dict[str, str]
) -> Iterator[pa.RecordBatch]:
    """Yield a file's statistics, followed by its rows conformed to ``schema``.

    The requested columns are decoded a second time only if they are too large to buffer.
    """
    buffered_batches, buffered_bytes = [], 0

    def buffer_batch(batch: pa.RecordBatch) -> None:
        nonlocal buffered_bytes
        buffered_batches.append(
            batch.select(_get_compatible_columns(batch.schema, requested_columns))
        )
        buffered_bytes += buffered_batches[-1].nbytes
        if buffered_bytes > _MAX_BUFFERED_BYTES:
            buffered_batches.clear()

    with _open(file) as stream:
        parquet_file = _open_valid_parquet(stream, file["path"], on_batch=buffer_batch)
        yield pa.RecordBatch.from_pylist(
            [_collect_file_stats(file, stream, parquet_file)], _FILE_STATS_SCHEMA
        )
        if parquet_file is None:
            return
        file_metadata = {
            name: pa.scalar(file[name], pa.string()) for name in _FILE_COLUMNS
        }
        for batch in buffered_batches or _iter_parquet_batches(
            parquet_file,
            _get_compatible_columns(parquet_file.schema_arrow, requested_columns),
        ):
            num_rows = batch.num_rows
            arrays_by_name = {
                name: pa.repeat(value, num_rows)
                for name, value in file_metadata.items()
            }
            arrays_by_name |= zip(batch.schema.names, batch.columns)
            yield _fill_missing_columns(arrays_by_name, num_rows, schema)
