"""Streaming jobs on the trade tape: marks from polls, hourly bars and post-settlement trades."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from oddsledger.functions.dates import SECONDS_PER_DAY, month_of_epoch
from oddsledger.functions.numbers import is_probability
from oddsledger.operators.relational import latest_per_key
from oddsledger.operators.series import RUNNING_MAX, with_running_aggregate
from oddsledger.operators.trades import parse_polls, tick_struct, with_period
from oddsledger.plans import views
from oddsledger.schemas import SOURCE_TABLES, parse_columns
from oddsledger.session import cached, run_in_parallel
from oddsledger.sources.merged_table import MergedTable
from oddsledger.sources.tables import Sources
from oddsledger.streaming.sinks import BatchLog, StreamJob

SECONDS_PER_HOUR = 3600

_HOURLY_KEY = ["period", "instrument_id", "hour_start"]
_TICK_TYPE = "struct<observed_at bigint, trade_id string, price double>"


class MarkDetector(StreamJob):
    """Emits a synthetic mark, exactly once, whenever an instrument's polled price changes.

    Polls are processed in arrival order. A poll that is not newer than every preceding valid poll
    is ignored as stale, so a mark never has to be retracted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        poll_columns = parse_columns(
            "instrument_id string, poll_id bigint, polled_at timestamp, price double"
        )
        mark_columns = parse_columns(
            """poll_id bigint, instrument_id string, observed_at bigint, released_at bigint,
            price double, previous_price double"""
        )
        self.last_polls = MergedTable(
            spark,
            f"{folder}/last_polls",
            poll_columns,
            ["instrument_id"],
            _get_latest_polls,
            filtered=True,
        )
        self.marks = BatchLog(spark, f"{folder}/marks", mark_columns)

    def start(self, polls_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._start(polls_df, self.apply_batch, every)

    def apply_batch(self, polls_df: DataFrame, batch_id: int) -> None:
        if self.last_polls.has_applied(batch_id):
            return
        time_columns = {
            "observed_at": unix_seconds("polled_at"),
            "released_at": unix_seconds(greatest("polled_at", "received_at")),
        }
        valid_df = (
            parse_polls(polls_df)
            .dropna(subset=["price", "received_at"])
            .drop("last_price")
        )
        with cached(valid_df), cached(
            _filter_in_order_polls(valid_df, self.last_polls.lookup(valid_df))
        ) as accepted_df:
            changes_df = accepted_df.filter("price IS DISTINCT FROM previous_price")
            # Write marks before state: if the job fails in between, the replay rewrites the same marks.
            self.marks.append(changes_df.withColumns(time_columns), batch_id)
            self.last_polls.add(accepted_df, batch_id)

    def read(self) -> DataFrame:
        return self.marks.read()


def _get_latest_polls(polls_df: DataFrame) -> DataFrame:
    return latest_per_key(polls_df, ["instrument_id"], ["polled_at"])


def _filter_in_order_polls(polls_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Keep polls that were the latest for their instrument on arrival, adding ``previous_price``.

    Polls in ``state_df`` have no arrival time, so they sort before the whole batch. Ties on poll
    time go to the earliest arrival, so the running maximum is the last accepted poll.
    """
    rank_key = struct(
        "polled_at",
        col("received_at").isNull().alias("remembered"),
        (-unix_micros("received_at")).alias("earliness"),
        bitwise_not("poll_id").alias("lower_id"),
        "price",
    )
    combined_df = polls_df.unionByName(state_df, allowMissingColumns=True).withColumn(
        "last", rank_key
    )
    arrival_order = ["received_at", "poll_id"]
    return (
        with_running_aggregate(
            combined_df,
            ["instrument_id"],
            arrival_order,
            "last",
            RUNNING_MAX,
            inclusive=False,
        )
        .filter(
            "received_at IS NOT NULL AND (last IS NULL OR polled_at > last.polled_at)"
        )
        .select(*polls_df.columns, col("last.price").alias("previous_price"))
    )


class HourlyBarAggregator(StreamJob):
    """Maintains hourly OHLC bars, quarantining trades that are late or have an invalid price."""

    def __init__(
        self, spark: SparkSession, folder: str, allowed_lateness: int = SECONDS_PER_DAY
    ):
        super().__init__(spark, folder)
        self.tolerance = allowed_lateness
        columns = (
            parse_columns(
                """period string, instrument_id string, hour_start bigint, high double, low double,
            row_count bigint"""
            )
            | dict.fromkeys(["first", "last"], _TICK_TYPE)
        )
        self.bars = MergedTable(
            spark, f"{folder}/bars", columns, _HOURLY_KEY, _merge_bars
        )
        self.unusable = BatchLog(spark, f"{folder}/unusable", SOURCE_TABLES["trades"])

    def start(self, trades: DataFrame, every: str | None = None) -> StreamingQuery:
        return self._start(trades, self.apply_batch, every)

    def apply_batch(self, trades: DataFrame, batch_id: int) -> None:
        observed_at = col("observed_at")
        is_on_time = col("received_at") <= observed_at + self.tolerance
        is_valid = coalesce(is_probability(col("price")) & is_on_time, lit(False))
        self.unusable.append(trades.filter(~is_valid), batch_id)
        single_trade_bars_df = with_period(trades.filter(is_valid)).withColumns(
            {
                "hour_start": observed_at - pmod(observed_at, lit(SECONDS_PER_HOUR)),
                "first": tick_struct(),
                "last": tick_struct(),
                "high": col("price"),
                "low": col("price"),
                "row_count": lit(1),
            }
        )
        self.bars.add(single_trade_bars_df, batch_id)

    def read(self) -> DataFrame:
        return self.bars.read().selectExpr(
            "instrument_id",
            "hour_start",
            "first.price AS open",
            "high",
            "low",
            "last.price AS close",
            "row_count",
        )


def _merge_bars(bars: DataFrame) -> DataFrame:
    aggregations = {
        "first": F.min,
        "last": F.max,
        "high": F.max,
        "low": F.min,
        "row_count": F.sum,
    }
    by_hour = bars.groupBy(*_HOURLY_KEY)
    return by_hour.agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    )


class PostSettlementTradeDetector(StreamJob):
    """Flags trades made within a day after their market settled, whichever stream arrives first.

    The trade log is partitioned by day and the much smaller resolution log by month. Each batch is
    joined with itself and with only the partitions that could match, so late data loses no matches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        trade_columns = parse_columns(
            """trade_id string, instrument_id string, market_id string, observed_at bigint,
            price double, day_number bigint"""
        )
        # A resolution is logged once for each of the two UTC days that its window overlaps.
        resolution_columns = parse_columns(
            """resolution_id string, market_id string, resolved_at bigint,
            winning_outcome_instrument_id string, day_number bigint, period string"""
        )
        match_columns = parse_columns(
            """trade_id string, resolution_id string, market_id string, seconds_after bigint,
            price double, on_winner boolean"""
        )
        self.trades = BatchLog(spark, f"{folder}/trades", trade_columns, ["day_number"])
        self.resolutions = BatchLog(
            spark, f"{folder}/resolutions", resolution_columns, ["period"]
        )
        self.matches = BatchLog(spark, f"{folder}/matches", match_columns)

    def start(
        self,
        trades: DataFrame,
        resolutions: DataFrame,
        catalog: Sources,
        every: str | None = None,
    ) -> StreamingQuery:
        dated_trades_df = trades.withColumn("day_number", _day_number("observed_at"))
        enriched_trades_df = dated_trades_df.join(
            views.get_instruments(catalog), "instrument_id"
        )
        first_day = _day_number("resolved_at")
        windows_df = resolutions.withColumn(
            "day_number", explode(array(first_day, first_day + 1))
        )
        windows_df = windows_df.withColumn(
            "period", month_of_epoch(col("day_number") * SECONDS_PER_DAY)
        )
        events_df = enriched_trades_df.select(*self.trades.columns).unionByName(
            windows_df.select(*self.resolutions.columns), allowMissingColumns=True
        )
        return self._start(events_df, self.apply_batch, every)

    def apply_batch(self, events_df: DataFrame, batch_id: int) -> None:
        with cached(events_df):
            is_trade = col("trade_id").isNotNull()
            trades = events_df.filter(is_trade).select(*self.trades.columns)
            resolutions = events_df.filter(~is_trade).select(*self.resolutions.columns)
            trade_periods, resolution_days = events_df.agg(
                collect_set(when(is_trade, month_of_epoch(col("observed_at")))),
                collect_set(when(~is_trade, col("day_number"))),
            ).first()
            all_resolutions = resolutions.unionByName(
                self.resolutions.read(batch_id, trade_periods)
            )
            late_matches = _join_trades_to_resolutions(
                self.trades.read(batch_id, resolution_days), resolutions
            )
            matches = _join_trades_to_resolutions(trades, all_resolutions).unionByName(
                late_matches
            )
            df_by_log = {
                self.matches: matches,
                self.trades: trades,
                self.resolutions: resolutions,
            }
            run_in_parallel(
                self.spark, lambda log: log.append(df_by_log[log], batch_id), df_by_log
            )

    def read(self) -> DataFrame:
        return self.matches.read()


def _day_number(epoch_column: str) -> Column:
    return floor(col(epoch_column) / SECONDS_PER_DAY)


def _join_trades_to_resolutions(trades: DataFrame, resolutions: DataFrame) -> DataFrame:
    return (
        trades.join(resolutions, ["market_id", "day_number"])
        .withColumn("seconds_after", col("observed_at") - col("resolved_at"))
        .withColumn(
            "on_winner", col("instrument_id") == col("winning_outcome_instrument_id")
        )
        .filter(col("seconds_after").between(0, SECONDS_PER_DAY))
    )
