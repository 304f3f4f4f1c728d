"""Common market, side and price selections used by most analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from oddsledger.functions.dates import epoch_to_date
from oddsledger.functions.labels import is_side
from oddsledger.functions.numbers import (
    from_fixed_point,
    to_fixed_point,
    is_probability,
)
from oddsledger.operators.relational import latest_per_key, filter_by_keys

# Total ordering of a market's bars. IDs break ties between bars that close at the same time.
BAR_ORDER = ("observed_at", "instrument_id", "price_bar_id")


def filter_by_side(
    df: DataFrame, label_col: str, side: str = "yes", match_full_label: bool = False
) -> DataFrame:
    return df.filter(is_side(col(label_col), side, match_full_label))


def filter_price_range(
    df: DataFrame, price_col: str, low: float = 0.01, high: float = 0.99
) -> DataFrame:
    """Filter out extreme prices, which indicate that the market was effectively settled."""
    return df.filter(col(price_col).between(low, high))


def exclude_derived_trades(trades: DataFrame) -> DataFrame:
    return trades.filter(~col("derived"))


def filter_binary_markets(markets: DataFrame) -> DataFrame:
    return markets.filter("market_kind = 'binary'")


def get_binary_resolutions(markets: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Return binary market resolutions that have a winning label, adding ``yes_won`` as 1 or 0."""
    label = col("winning_outcome_label")
    labeled = resolutions.filter(label.isNotNull())
    binary_resolutions = filter_by_keys(
        labeled, filter_binary_markets(markets), "market_id"
    )
    return binary_resolutions.withColumn("yes_won", is_side(label).cast("int"))


def get_last_bar_before_resolution(
    candles: DataFrame, time_col: str = "observed_at"
) -> DataFrame:
    """Return each market's latest bar at or before ``resolved_at``, with no staleness limit.

    ``candles`` must include ``resolved_at``. With ``time_col="released_at"``, the bar must have
    been available by that time.
    """
    eligible_bars = candles.filter(col(time_col) <= col("resolved_at"))
    return latest_per_key(eligible_bars, ["market_id"], BAR_ORDER)


def get_daily_closes(candles: DataFrame) -> DataFrame:
    """Return the last valid close per instrument and UTC day.

    Each instrument has at most one row per day, so a window partitioned by instrument is safe on
    the result regardless of the input bar count.
    """
    return (
        candles.filter(is_probability(col("close")))
        .groupBy(
            "instrument_id", "market_id", epoch_to_date(col("observed_at")).alias("day")
        )
        .agg(
            F.max(struct("observed_at", "price_bar_id", "close"))["close"].alias(
                "close"
            )
        )
    )


def with_day_offset_values(
    daily_df: DataFrame, value_col: str, offsets: dict[str, int]
) -> DataFrame:
    """Add the instrument's ``value_col`` at each exact calendar-day offset, or null if missing."""

    # Range frames over dates require SQL. Ordering by the date itself lets all of these windows
    # share one sort.
    def value_at_offset(offset: int) -> Column:
        frame = f"RANGE BETWEEN {offset} FOLLOWING AND {offset} FOLLOWING"
        return expr(
            f"max(`{value_col}`) OVER (PARTITION BY instrument_id ORDER BY day {frame})"
        )

    return daily_df.withColumns(
        {name: value_at_offset(offset) for name, offset in offsets.items()}
    )


def with_daily_change(closes: DataFrame) -> DataFrame:
    """Add ``change``, the exact difference from the prior calendar day's close (null if absent)."""
    with_previous = with_day_offset_values(closes, "close", {"previous_close": -1})
    change = to_fixed_point(col("close")) - to_fixed_point(col("previous_close"))
    return with_previous.withColumn("change", from_fixed_point(change))


def compute_daily_changes(candles: DataFrame) -> DataFrame:
    changes = with_daily_change(get_daily_closes(candles)).filter("change IS NOT NULL")
    return changes.select("instrument_id", "market_id", "day", "change")
