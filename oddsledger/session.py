"""Spark session setup and runtime utilities shared by jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from oddsledger.schemas import Columns, to_arrow_schema, parse_columns

ROWS_PER_TASK_SETTING = "spark.oddsledger.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_JOIN_SETTINGS = {
    # Split skewed partitions even if the next step groups by the join key, as most bar analyses do.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Let AQE optimize the final shuffle of a cached plan too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Use a shuffled hash join instead of sorting the fact table when runtime statistics show that
    # each partition of the lookup table fits in a task.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Fact rows take 10 to 25 times as much space in a sort as in a file or a shuffle, so Spark's
    # default partition sizes would cause spills.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_STORED_BYTES_PER_PARTITION = 8 << 20
_MAX_PARTITIONS = 100_000
_shared_folder_lock = threading.Lock()


def get_spark(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName("oddsledger").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_joins(spark: SparkSession) -> None:
    """Configure the session for skewed keys and wide rows without overriding existing settings."""
    for setting, value in _JOIN_SETTINGS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def tune_initial_partitions(df: DataFrame) -> DataFrame:
    """Scale the initial shuffle partition count to the size of file-backed ``df``; return ``df``.

    AQE coalesces small partitions but never splits large ones for a window or an aggregation, so
    with a fixed count the task size would grow with the table. The count is never lowered.
    """
    if hasattr(df, "_jdf"):
        size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        num_partitions = min(size_bytes // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS)
        conf = df.sparkSession.conf
        if num_partitions > int(
            conf.get(_INITIAL_PARTITIONS_SETTING, None) or conf.get(_PARTITIONS_SETTING)
        ):
            conf.set(_INITIAL_PARTITIONS_SETTING, num_partitions)
    return df


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, raised if needed to one partition per core."""
    return max(
        int(spark.conf.get(_PARTITIONS_SETTING)), spark.sparkContext.defaultParallelism
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so that AQE does not coalesce partitions.

    Use this before a step whose cost is not proportional to its input size in bytes.
    """
    return df.repartition(get_task_count(df.sparkSession), *keys)


def get_shared_folder(spark: SparkSession) -> str:
    """Return this session's folder under ``spark.checkpoint.dir``, shared by all executors."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="oddsledger-")
            )
        return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for a job that has no output folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet folder, by default a shared scratch one, and read it back.

    Unlike a checkpoint, the result has size statistics that Spark can use to pick join strategies.
    """
    folder = folder or new_scratch_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_in_parallel(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run one independent job per item concurrently, so that small tables use idle executors."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_metadata_df(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame of job metadata, such as one row per table and month."""
    schema = to_arrow_schema(parse_columns(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)
