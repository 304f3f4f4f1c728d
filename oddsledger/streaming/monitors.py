"""Maintain market status, momentum signals and bar defect counts from out-of-order streams."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from oddsledger.functions.dates import SECONDS_PER_DAY, epoch_to_date
from oddsledger.functions.labels import market_status
from oddsledger.functions.numbers import to_fixed_point
from oddsledger.operators.backtest import (
    DEFAULT_SMA_WINDOW,
    momentum_signal,
    moving_average,
)
from oddsledger.operators.checks import (
    conditional_counts,
    has_null_time,
    is_invalid_bar,
    is_released_early,
)
from oddsledger.operators.markets import BAR_ORDER
from oddsledger.operators.normalize import attach_winner_label, filter_daily_bars
from oddsledger.operators.relational import filter_by_keys
from oddsledger.operators.temporal import drop_late_bars
from oddsledger.plans import views
from oddsledger.schemas import parse_columns, to_ddl
from oddsledger.sources.merged_table import MergedTable
from oddsledger.sources.tables import Sources
from oddsledger.streaming.sinks import StreamJob

_FIRST_RESOLUTION_COLUMNS = parse_columns(
    """resolved_at bigint, resolution_id string, winning_outcome_instrument_id string,
    winning_outcome_label string"""
)
_RECENT_BAR_COLUMNS = parse_columns(
    "observed_at bigint, instrument_id string, price_bar_id string, close double"
)
_DEFECT_COUNT_COLUMNS = parse_columns(
    """arrival_day date, bar_count bigint, orphan_bars bigint, bad_price_bars bigint,
    null_time_bars bigint, early_bars bigint, late_bars bigint"""
)


class MarketStatus(StreamJob):
    """Updates each market's status and earliest resolution as resolutions arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        columns = parse_columns(
            "market_id string, status string, resolution_count bigint"
        )
        columns["first"] = f"struct<{to_ddl(_FIRST_RESOLUTION_COLUMNS)}>"
        self.catalog = MergedTable(
            spark, f"{folder}/catalog", columns, ["market_id"], self._merge
        )

    def start(
        self, resolutions: DataFrame, catalog: Sources, every: str | None = None
    ) -> StreamingQuery:
        markets_df = catalog["prediction_markets"]
        if not self.catalog.exists():
            null_resolution = f"CAST(NULL AS {self.catalog.columns['first']}) AS first"
            columns = [
                "market_id",
                "'open' AS status",
                "0L AS resolution_count",
                null_resolution,
            ]
            self.catalog.overwrite(markets_df.selectExpr(*columns))

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            matched_df = filter_by_keys(batch_df, markets_df, "market_id")
            updates_df = attach_winner_label(
                matched_df, catalog["prediction_outcomes"]
            ).select(
                "market_id",
                lit(1).alias("resolution_count"),
                struct(*_FIRST_RESOLUTION_COLUMNS).alias("first"),
            )
            self.catalog.add(updates_df, batch_id)

        return self._start(resolutions, apply_batch, every)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("market_id").agg(
            F.sum("resolution_count").alias("resolution_count"),
            F.min("first").alias("first"),
        )
        return merged_df.withColumn("status", market_status(col("first")))

    def read(self) -> DataFrame:
        return self.catalog.read().select(
            "market_id",
            "status",
            "resolution_count",
            "first.resolution_id",
            "first.resolved_at",
            "first.winning_outcome_instrument_id",
            "first.winning_outcome_label",
        )


class MomentumSignal(StreamJob):
    """Maintains each binary market's signal, retaining only its latest ``sma_window`` bars."""

    def __init__(
        self, spark: SparkSession, folder: str, sma_window: int = DEFAULT_SMA_WINDOW
    ):
        super().__init__(spark, folder)
        self.sma_window = sma_window
        columns = parse_columns(
            """market_id string, bar_count bigint, last_observed_at bigint, last_close double,
            sma double, signal int"""
        )
        columns["recent"] = f"array<struct<{to_ddl(_RECENT_BAR_COLUMNS)}>>"
        self.signals = MergedTable(
            spark, f"{folder}/signals", columns, ["market_id"], self._merge
        )

    def start(
        self, bars: DataFrame, catalog: Sources, every: str | None = None
    ) -> StreamingQuery:
        instruments_df = views.get_yes_instruments(catalog)

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            candles_df = drop_late_bars(filter_daily_bars(batch_df)).join(
                instruments_df, "instrument_id"
            )
            recent_bars = array(struct(*_RECENT_BAR_COLUMNS)).alias("recent")
            updates_df = candles_df.select(
                "market_id", lit(1).alias("bar_count"), recent_bars
            )
            self.signals.add(updates_df, batch_id)

        return self._start(bars, apply_batch, every)

    def _merge(self, df: DataFrame) -> DataFrame:
        window_size = self.sma_window
        # Spark also applies this rank limit before the shuffle, which limits skew from hot markets.
        newest_first = Window.partitionBy("market_id").orderBy(*map(desc, BAR_ORDER))
        latest_df = (
            df.select("market_id", inline("recent"))
            .withColumn("age", row_number().over(newest_first))
            .filter(col("age") <= window_size)
            .groupBy("market_id")
            .agg(
                sort_array(collect_list(struct(*_RECENT_BAR_COLUMNS)), asc=False).alias(
                    "recent"
                ),
                when(
                    count("close") == window_size, F.sum(to_fixed_point(col("close")))
                ).alias("total"),
            )
        )
        last_bar = col("recent")[0]
        close_sum = col("total")
        counts_df = df.groupBy("market_id").agg(F.sum("bar_count").alias("bar_count"))
        return counts_df.join(latest_df, "market_id").withColumns(
            {
                "last_observed_at": last_bar["observed_at"],
                "last_close": last_bar["close"],
                "sma": moving_average(close_sum, window_size),
                "signal": momentum_signal(last_bar["close"], close_sum, window_size),
            }
        )

    def read(self) -> DataFrame:
        return self.signals.read().drop("recent")


class QualityMonitor(StreamJob):
    """Runs data quality checks on streaming bars and maintains defect counts per arrival day.

    Bars are pre-aggregated per instrument and day before the catalog join to avoid hot-key skew.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["arrival_day"]
        self.counts = MergedTable(
            spark, f"{folder}/counts", _DEFECT_COUNT_COLUMNS, keys, self._merge
        )

    def start(
        self, bars: DataFrame, catalog: Sources, every: str | None = None
    ) -> StreamingQuery:
        defect_conditions = {
            "bad_price_bars": is_invalid_bar(),
            "null_time_bars": has_null_time("candles_1d"),
            "early_bars": is_released_early("candles_1d"),
            "late_bars": col("released_at") > col("observed_at") + SECONDS_PER_DAY,
        }
        arrival_day = epoch_to_date(coalesce("received_at", lit(0))).alias(
            "arrival_day"
        )
        orphan_count = when(col("market_id").isNull(), col("bar_count")).otherwise(0)

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts_df = (
                filter_daily_bars(batch_df)
                .groupBy("instrument_id", arrival_day)
                .agg(
                    count("*").alias("bar_count"),
                    *conditional_counts(defect_conditions),
                )
                .join(views.get_instruments(catalog), "instrument_id", "left")
            )
            self.counts.add(counts_df.withColumn("orphan_bars", orphan_count), batch_id)

        return self._start(bars, apply_batch, every)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        day_column, *count_columns = _DEFECT_COUNT_COLUMNS
        return df.groupBy(day_column).agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )

    def read(self) -> DataFrame:
        return self.counts.read()
