"""Shuffle facts directly to the tasks that write them, and co-partition their lookups.

With a lookup too large to broadcast, facts would be shuffled twice: by instrument for the join and
by month for the write. Here they are shuffled once, and each instrument's lookup rows are
replicated to the tasks that need them.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from oddsledger.operators.relational import join_all, cluster_for_compression
from oddsledger.session import rows_per_task, create_metadata_df, materialize

# Column holding the ID of the task (partition) that a row is assigned to.
TASK_COLUMN = "_task"

_MIN_ROWS_PER_TASK = 20_000
_SPLITS_PER_TASK = 16


def _allocate_tasks(
    rows_by_period: dict[str, int], task_capacity: int
) -> list[tuple[str, int, int]]:
    """Return (period, first task ID, task count) for each month. Small months share a task."""
    allocations = []
    total_tasks = 0
    remaining_capacity = 0
    for period, row_count in sorted(rows_by_period.items()):
        task_count = ceil(row_count / task_capacity)
        if row_count > remaining_capacity:
            total_tasks = total_tasks + task_count
            remaining_capacity = task_capacity
        remaining_capacity -= row_count
        allocations.append((period, total_tasks - task_count, task_count))
    return allocations


class BalancedPartitioner:
    """Partition facts into evenly sized tasks, by ``period`` and then by ``join_key``.

    A key with many rows in a month is salted with the hash of ``salt_key``, so its rows with the
    same month and ``salt_key`` stay co-located. The facts are counted up front, reading only the
    partitioning columns, and must be identical on every read. The driver holds one row per month
    and a few per task.
    """

    def __init__(self, facts: DataFrame, join_key: str, salt_key: Column):
        spark, self._owner = facts.sparkSession, join_key
        self._cells = materialize(facts.groupBy("period", join_key).count())
        rows_by_period = dict(self._cells.groupBy("period").sum("count").collect())
        rows_per_core = (
            sum(rows_by_period.values()) // spark.sparkContext.defaultParallelism
        )
        task_capacity = min(
            rows_per_task(spark), max(rows_per_core, _MIN_ROWS_PER_TASK)
        )
        allocations = _allocate_tasks(rows_by_period, task_capacity)
        self._tasks = max(
            (first_task + task_count for _, first_task, task_count in allocations),
            default=1,
        )
        self._shares = create_metadata_df(
            spark, allocations, "period string, _first int, _width int"
        )
        self._piece_rows = ceil(task_capacity / _SPLITS_PER_TASK)

        hot_keys = self._cells.filter(col("count") > self._piece_rows)
        salt_counts = hot_keys.select(
            self._cell(), F.ceil(col("count") / self._piece_rows)
        ).collect()
        self._crowded = create_metadata_df(
            spark, dict(salt_counts).items(), "_cell bigint, _pieces int"
        )
        salted = self._with_shares(facts).withColumn(
            "_piece", pmod(xxhash64(salt_key), "_pieces")
        )
        self.assigned = salted.select(*facts.columns, self._task())

    def _cell(self) -> Column:
        return xxhash64("period", self._owner)

    def _with_shares(self, df: DataFrame) -> DataFrame:
        return (
            df.join(broadcast(self._shares), "period")
            .join(broadcast(self._crowded), self._cell() == col("_cell"), "left")
            .fillna({"_pieces": 1})
        )

    def _task(self) -> Column:
        salted_hash = F.hash(self._owner).cast("bigint") + col("_piece")
        return (
            (col("_first") + pmod(salted_hash, "_width")).cast("int").alias(TASK_COLUMN)
        )

    def scattered(self, key: Column) -> DataFrame:
        """Return the ``key`` values, as ``_key``, that span several tasks or exceed the split size."""
        spans_tasks = F.min(TASK_COLUMN) != F.max(TASK_COLUMN)
        is_oversized = count("*") > self._piece_rows
        flagged = self.assigned.groupBy(key.alias("_key")).agg(
            (spans_tasks | is_oversized).alias("found")
        )
        return materialize(flagged.filter("found").select("_key"))

    def deal(self, facts: DataFrame) -> DataFrame:
        """Repartition the ``assigned`` facts, or a subset of them, by task ID."""
        return cluster_for_compression(facts, self._owner).repartitionById(
            self._tasks, TASK_COLUMN
        )

    def join(
        self, facts: DataFrame, lookups: Sequence[DataFrame], on: str, how: str
    ) -> DataFrame:
        """Inner or left join each lookup on the join key without reshuffling the output of ``deal``."""
        salt = explode(sequence(lit(0), col("_pieces") - 1))
        assignments = (
            self._with_shares(self._cells)
            .withColumn("_piece", salt)
            .select(on, self._task())
        )
        tasks_by_key = assignments.groupBy(on).agg(
            collect_set(TASK_COLUMN).alias(TASK_COLUMN)
        )
        # Merging the lookups with a full join first would force another shuffle on the join key.
        replicated = join_all([tasks_by_key, *lookups], on, how).withColumn(
            TASK_COLUMN, explode(TASK_COLUMN)
        )
        copartitioned = replicated.repartitionById(self._tasks, TASK_COLUMN)
        # Each task receives only the lookup rows for its own facts, so the build side fits in memory.
        return facts.join(copartitioned.hint("shuffle_hash"), [TASK_COLUMN, on], how)
