"""Read the normalized source tables from any supported backend."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from oddsledger.functions.numbers import finite_or_null
from oddsledger.operators.relational import filter_by_keys
from oddsledger.schemas import INPUT_TABLES, Columns, to_ddl
from oddsledger.session import empty_table, tune_initial_partitions, tune_joins
from oddsledger.sources import storage
from oddsledger.sources.release import read_as_source_table


def get_declared_columns(table: str) -> Columns:
    if table not in INPUT_TABLES:
        raise ValueError(
            f"unknown source table {table!r}; choose from {', '.join(INPUT_TABLES)}"
        )
    return INPUT_TABLES[table]


def _cast_to_declared_types(df: DataFrame, table: str) -> DataFrame:
    columns = get_declared_columns(table).items()
    return df.selectExpr(
        *[f"try_cast(`{name}` AS {dtype}) AS `{name}`" for name, dtype in columns]
    )


def _get_double_columns(table: str) -> list[str]:
    return [
        name for name, dtype in get_declared_columns(table).items() if dtype == "double"
    ]


def apply_declared_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns, replacing NaN and infinite values with null."""
    return _cast_to_declared_types(df, table).withColumns(
        {name: finite_or_null(col(name)) for name in _get_double_columns(table)}
    )


def _push_down_filter(df: DataFrame, table: str, where: Column | str) -> DataFrame:
    """Apply ``where`` before NaN normalization, when safe, to allow predicate pushdown.

    It is safe if, for each double column, the optimizer shows that ``where`` either ignores the
    column or rejects nulls in it. Rows containing NaN then either evaluate the same before and
    after normalization, or would be dropped anyway.
    """

    def get_optimized_plan(input_df: DataFrame):
        return input_df.filter(where).select()._jdf.queryExecution().optimizedPlan()

    typed_df = _cast_to_declared_types(df, table)
    if not hasattr(typed_df, "_jdf"):
        # Spark Connect clients cannot access the optimized plan.
        return typed_df
    null_plans = [
        get_optimized_plan(typed_df.withColumn(name, lit(None).cast("double")))
        for name in _get_double_columns(table)
    ]
    safe_plans = get_optimized_plan(typed_df), get_optimized_plan(
        typed_df.filter(lit(False))
    )
    can_push_down = all(any(map(plan.sameResult, safe_plans)) for plan in null_plans)
    return typed_df.filter(where) if can_push_down else typed_df


def build_key_range_predicates(column: str, readers: int) -> list[str]:
    """Build SQL predicates that assign each row to exactly one reader, evenly for UUID keys."""
    bounds = [uuid.UUID(int=(2**128 * i) // readers) for i in range(1, readers)]
    if not bounds:
        return ["1 = 1"]
    inner = [
        f"{column} >= '{low}' AND {column} < '{high}'" for low, high in pairwise(bounds)
    ]
    first = f"{column} < '{bounds[0]}' OR {column} IS NULL"
    last = f"{column} >= '{bounds[-1]}'"
    return [first, *inner, last]


class Sources:
    """Look up source tables by name, e.g. ``sources["trades"]``, with the declared schema applied.

    Tables are ``repeatable`` if every read returns the same rows and column pruning makes narrow
    reads cheap, as with Parquet. For any other source, writers read the fact tables only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: Callable[[str], DataFrame],
        repeatable: bool = False,
    ):
        tune_joins(spark)
        self.spark = spark
        self.repeatable = repeatable
        self._load = loader
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        """Read tables from ``folder/NAME.parquet``, each a single file or a directory."""

        def load_table(table: str) -> DataFrame:
            reader = spark.read.schema(to_ddl(INPUT_TABLES[table]))
            return tune_initial_partitions(reader.parquet(f"{folder}/{table}.parquet"))

        return cls(spark, load_table, repeatable=True)

    @classmethod
    def from_database(
        cls,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str],
        readers: int = 32,
    ) -> "Sources":
        """Read each table over JDBC with ``readers`` tasks, range-partitioned on its first ID.

        Pass the user and password in ``properties``; Spark omits those from plans and logs.
        """

        def load_table(table: str) -> DataFrame:
            key = next(
                name for name, dtype in INPUT_TABLES[table].items() if dtype == "string"
            )
            predicates = build_key_range_predicates(key, readers)
            return spark.read.jdbc(
                url, table, predicates=predicates, properties=dict(properties)
            )

        return cls(spark, load_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Sources":
        """Read tables from a database in the Spark catalog."""
        return cls(spark, lambda table: spark.table(f"{database}.{table}"))

    @classmethod
    def from_release(cls, spark: SparkSession, release: str) -> "Sources":
        """Reconstruct the source tables from a published release (a single venue's folder)."""
        if not storage.exists(storage.qualify_path(spark, release)):
            raise FileNotFoundError(f"there is no release at {release}")
        return cls(spark, lambda table: read_as_source_table(spark, release, table))

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        repeatable: bool = False,
    ) -> "Sources":
        """Wrap existing DataFrames as source tables. Omitted tables are empty."""

        def load_table(table: str) -> DataFrame:
            return (
                frames[table]
                if table in frames
                else empty_table(spark, INPUT_TABLES[table])
            )

        return cls(spark, load_table, repeatable)

    def __getitem__(self, table: str) -> DataFrame:
        get_declared_columns(table)
        if table not in self._tables:
            self._tables[table] = apply_declared_schema(self._load(table), table)
        return self._tables[table]

    def scan(
        self,
        table: str,
        columns: Sequence[str],
        where: Column | str | None = None,
        key_table: str | None = None,
    ) -> DataFrame:
        """Select ``columns`` from rows that match ``where`` and whose key is in ``key_table``.

        The projection is pushed down to the source. So is the filter, unless it accepts a null
        double, which may be stored as NaN. The join key is the first column of ``key_table``.
        """
        unknown_columns = [
            name for name in columns if name not in get_declared_columns(table)
        ]
        if unknown_columns:
            raise ValueError(f"{table} has no column {', '.join(unknown_columns)}")
        if where is None:
            df = self[table]
        else:
            df = apply_declared_schema(
                _push_down_filter(self._load(table), table, where), table
            ).filter(where)
        if key_table is not None:
            keys_df = self[key_table]
            df = filter_by_keys(df, keys_df, keys_df.columns[0])
        return df.select(*columns)


SourceLike = str | Sources


def as_sources(spark: SparkSession, source: SourceLike) -> Sources:
    return source if isinstance(source, Sources) else Sources.from_folder(spark, source)


def read_source_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a source table from Parquet files as they arrive in ``folder``."""
    reader = spark.readStream.schema(to_ddl(get_declared_columns(table)))
    return apply_declared_schema(
        reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder), table
    )
