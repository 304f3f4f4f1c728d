"""Trade operators: deduplicate events, derive marks from price polls and build bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lag,
    struct,
    when,
    xxhash64,
)

from oddsledger.functions.dates import month_of_epoch
from oddsledger.functions.numbers import DECIMAL_PATTERN, is_probability
from oddsledger.operators.placement import TASK_COLUMN, BalancedPartitioner
from oddsledger.operators.relational import first_per_key
from oddsledger.operators.series import apply_bounded_window


def event_key() -> Column:
    """Return the deduplication key: the external trade id, falling back to ``trade_id``."""
    return coalesce("external_trade_id", "trade_id")


def arrival_rank() -> Column:
    """Return a sort key for duplicates: ``received_at``, then ``trade_id``, with nulls last."""
    return expr(
        """named_struct('untimed', received_at IS NULL, 'received_at', received_at,
        'unnamed', trade_id IS NULL, 'trade_id', trade_id)"""
    )


def with_period(trades: DataFrame) -> DataFrame:
    return trades.withColumn("period", month_of_epoch(col("observed_at")))


def dedupe_trades(
    trades: DataFrame, scope: str = "month", within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate trades, keeping the earliest received record of each event.

    ``scope`` is "month" to deduplicate per ``period``, or "global" to do so across all periods.
    Columns in ``within`` are added to the deduplication key.
    """
    if scope not in ("month", "global"):
        raise ValueError(f"scope must be 'month' or 'global', not {scope!r}")
    keys = [event_key(), "period"] if scope == "month" else [event_key()]
    # Same ordering as ``arrival_rank``, but avoids carrying its struct through sorts and shuffles.
    arrival_order = [asc_nulls_last("received_at"), asc_nulls_last("trade_id")]
    return first_per_key(trades, [*keys, *within], arrival_order)


def partition_and_deduplicate_trades(partitioner: BalancedPartitioner) -> DataFrame:
    """Repartition trades by task, keeping the earliest received record per event and ``period``.

    Duplicates with the same instrument are co-located in its partition. Events whose duplicates
    would span partitions or cause skew are identified by key hash and deduplicated first.
    """
    trades = partitioner.assigned
    key_hash = xxhash64(event_key(), "period")
    if not (scattered_keys := partitioner.scattered(key_hash)).isEmpty():
        join_condition = key_hash == col("_key")
        deduplicated = dedupe_trades(
            trades.join(scattered_keys, join_condition, "left_semi")
        )
        trades = trades.join(scattered_keys, join_condition, "left_anti").unionByName(
            deduplicated
        )
    return dedupe_trades(partitioner.deal(trades), within=[TASK_COLUMN])


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse ``last_price`` into a numeric ``price`` column in [0, 1], or null if it is invalid."""
    raw_price = col("last_price")
    price = raw_price.try_cast("double")
    is_valid = raw_price.rlike(rf"^ *{DECIMAL_PATTERN} *\z") & is_probability(price)
    return polls.withColumn("price", when(is_valid, F.abs(price)))


def filter_price_changes(polls: DataFrame) -> DataFrame:
    """Keep each instrument's first valid poll and its price changes from ``parse_polls`` output."""

    def with_previous_price(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous_price", lag("price").over(window))

    keys = ["instrument_id"]
    order_by = ["polled_at", "poll_id"]
    valid_polls = polls.filter("price IS NOT NULL").select(*keys, *order_by, "price")
    poll_counts = polls.groupBy(*keys).count()
    # A duplicate poll sorts right after the original, so it is dropped as an unchanged price.
    lagged = apply_bounded_window(
        valid_polls, keys, order_by, with_previous_price, before=1, sizes=poll_counts
    )
    return lagged.filter("price IS DISTINCT FROM previous_price")


def tick_struct() -> Column:
    """Return a struct that sorts prices in trade order: min is a bar's open, max is its close."""
    return struct("observed_at", "trade_id", "price")
