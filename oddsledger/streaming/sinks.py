"""Base class and exactly-once append sink shared by the streaming jobs.

Unbounded state is stored in Parquet tables rather than Spark's state store. Results must include
arbitrarily late rows, which a watermark would drop, and a table can be joined and aggregated
with the usual skew mitigations.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from oddsledger.schemas import Columns, to_ddl
from oddsledger.session import empty_table, tune_joins
from oddsledger.sources import storage
from oddsledger.sources.monthly import MAX_ROWS_PER_FILE


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder and resumes from it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of its latest micro-batch."""

    def _start(
        self,
        stream_df: DataFrame,
        apply_batch: Callable[[DataFrame, int], None],
        every: str | None,
    ) -> StreamingQuery:
        """Trigger at interval ``every`` (e.g. "1 minute"); if unset, drain the input and stop."""
        tune_joins(self.spark)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


class BatchLog:
    """An idempotent append-only Parquet table: a replayed micro-batch overwrites its own rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Columns,
        partitions: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        self.columns = columns
        self.partitions = partitions

    def append(self, df: DataFrame, batch_id: int) -> None:
        selected_df = df.select(*self.columns)
        output_df = (
            selected_df.hint("rebalance", *self.partitions)
            if self.partitions
            else selected_df
        )
        (
            output_df.withColumn("batch_id", lit(batch_id))
            .write.options(
                partitionOverwriteMode="dynamic", maxRecordsPerFile=MAX_ROWS_PER_FILE
            )
            .parquet(self.folder, "overwrite", [*self.partitions, "batch_id"], "snappy")
        )

    def read(
        self, before_batch: int | None = None, partition_values: Iterable | None = None
    ) -> DataFrame:
        """Read the log. ``partition_values`` prunes file listing on the first partition column."""
        if partition_values is None:
            folders = [self.folder] if storage.exists(self.folder) else []
        else:
            partition_paths = (
                f"{self.folder}/{self.partitions[0]}={value}"
                for value in partition_values
            )
            folders = list(filter(storage.exists, partition_paths))
        if before_batch == 0 or not folders:
            return empty_table(self.spark, self.columns)
        reader = self.spark.read.schema(f"{to_ddl(self.columns)}, batch_id bigint")
        df = reader.option("basePath", self.folder).parquet(
            *map(storage.literal_path, folders)
        )
        filtered_df = (
            df if before_batch is None else df.filter(col("batch_id") < before_batch)
        )
        return filtered_df.select(*self.columns)
