"""Streaming jobs that publish trades and convert exported lines to Parquet as files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from oddsledger.config import DEFAULT_CONFIG, ReleaseConfig
from oddsledger.operators.lines import (
    select_accepted_rows,
    parse_lines,
    select_rejected_lines,
)
from oddsledger.operators.secrets import fail_on_secret_leak
from oddsledger.operators.trades import (
    arrival_rank,
    dedupe_trades,
    event_key,
    with_period,
)
from oddsledger.plans.publish import release_stored_trades
from oddsledger.plans.records import build_records
from oddsledger.schemas import PUBLISHED_TABLES, parse_columns, get_published_table
from oddsledger.session import cached
from oddsledger.sources.layout import period_from_file_path
from oddsledger.sources.merged_table import MergedTable
from oddsledger.sources.monthly import LINE_OPTIONS
from oddsledger.sources.tables import Sources
from oddsledger.streaming.sinks import BatchLog, StreamJob


class TradePublisher(StreamJob):
    """Upserts out-of-order trades into an enriched monthly table, deduplicated by event key.

    A duplicate with an earlier receipt time replaces the stored row, however late it is delivered.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: ReleaseConfig = DEFAULT_CONFIG
    ):
        super().__init__(spark, folder)
        self.config = config
        columns = PUBLISHED_TABLES["trades"].columns | {"period": "string"}
        keys = [event_key(), "period"]
        table_path = f"{folder}/trades"
        self.trades = MergedTable(
            spark,
            table_path,
            columns,
            keys,
            dedupe_trades,
            filtered=True,
            alike="instrument_id",
        )

    def start(
        self, trades: DataFrame, catalog: Sources, every: str | None = None
    ) -> StreamingQuery:
        def enrich_trades(deduped_df: DataFrame) -> DataFrame:
            records_df = build_records(
                catalog, "trades", deduped_df, self.config, as_stored=True
            )
            return fail_on_secret_leak(records_df, self.config.credential_fragment)

        def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self.trades.keep_best(
                with_period(batch_df), arrival_rank(), complete=enrich_trades
            )

        return self._start(trades, upsert_batch, every)

    def read(self) -> DataFrame:
        return self.trades.read()

    def cut_release(self, output_folder: str) -> DataFrame:
        """Publish committed batches as an immutable release. Safe to call while the stream runs."""
        return release_stored_trades(self.trades, output_folder, config=self.config)


class LineConverter(StreamJob):
    """Appends a table's exported lines to typed monthly Parquet and quarantines malformed lines."""

    def __init__(self, spark: SparkSession, folder: str, table: str):
        super().__init__(spark, folder)
        self.table = table
        columns = get_published_table(table).columns | {"period": "string"}
        self.rows = BatchLog(spark, f"{folder}/{table}", columns, ["period"])
        rejected_columns = parse_columns(
            "table_name string, period string, line string"
        )
        self.rejected = BatchLog(spark, f"{folder}/rejected", rejected_columns)

    def start(
        self, raw: str, files_per_batch: int = 1000, every: str | None = None
    ) -> StreamingQuery:
        """Stream the table's monthly folders under the export folder ``raw``."""
        lines_df = (
            self.spark.readStream.options(
                **LINE_OPTIONS, maxFilesPerTrigger=files_per_batch
            )
            .text(f"{raw}/{self.table}", recursiveFileLookup=True)
            .withColumnRenamed("value", "line")
            .select("line", period_from_file_path())
        )
        return self._start(lines_df, self.apply_batch, every)

    def apply_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(lines_df, self.table)) as parsed_df:
            self.rows.append(select_accepted_rows(parsed_df, self.table), batch_id)
            self.rejected.append(select_rejected_lines(parsed_df, self.table), batch_id)

    def read(self) -> DataFrame:
        return self.rows.read()
