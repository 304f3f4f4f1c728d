"""A moving-average momentum strategy and its metrics, built on window functions and aggregates.

The strategy is long for a bar when the previous close was above its moving average, and flat
otherwise. Windows are measured in bars, not days, and trading costs are not modeled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from oddsledger.functions.numbers import (
    clipped_return,
    finite_or_null,
    from_fixed_point,
    to_fixed_point,
    round_scaled,
)
from oddsledger.operators.markets import BAR_ORDER
from oddsledger.operators.series import apply_bounded_window
from oddsledger.operators.temporal import drop_late_bars

DEFAULT_SMA_WINDOW = 14
MIN_HISTORY_BARS = 30
MAX_BAR_MOVE = 0.5
TRADING_DAYS_PER_YEAR = 252


def time_range(
    start_col: str = "first_observed_at", end_col: str = "last_observed_at"
) -> list[Column]:
    """Return aggregates for the earliest and latest timestamps of a set of bars or time ranges."""
    return [
        F.min(start_col).alias("first_observed_at"),
        F.max(end_col).alias("last_observed_at"),
    ]


def market_bar_counts(
    bars: DataFrame, instruments: DataFrame, min_bars: int = 1
) -> DataFrame:
    """Return the bar ``count`` and ``time_range`` of each market with ``min_bars`` bars or more."""
    instrument_stats = bars.groupBy("instrument_id").agg(
        count("*").alias("count"), *time_range("observed_at", "observed_at")
    )
    return (
        instruments.join(instrument_stats, "instrument_id")
        .groupBy("market_id")
        .agg(F.sum("count").alias("count"), *time_range())
        .filter(col("count") >= min_bars)
    )


def backtest_universe(
    bars: DataFrame,
    instruments: DataFrame,
    resolutions: DataFrame,
    min_bars: int = MIN_HISTORY_BARS,
) -> DataFrame:
    """Select ``instruments`` of resolved markets with enough history and add ``market_bar_counts``.

    A bar counts once per resolution of its market. That count is stored in ``copies`` to avoid
    join fan-out. Selecting resolved, long-lived markets itself introduces look-ahead bias.
    """
    resolution_counts = resolutions.groupBy("market_id").agg(count("*").alias("copies"))
    eligible_markets = market_bar_counts(bars, instruments, min_bars)
    return instruments.join(eligible_markets, "market_id").join(
        resolution_counts, "market_id"
    )


def moving_total(window: WindowSpec, length: int) -> Column:
    """Return the exact fixed-point sum of the last ``length`` closes, or null if any is missing."""
    frame = window.rowsBetween(1 - length, Window.currentRow)
    return when(count("_units").over(frame) == length, F.sum("_units").over(frame))


def moving_average(total: Column, length: int) -> Column:
    return from_fixed_point(total) / length


def momentum_signal(close: Column, total: Column, length: int) -> Column:
    """Return 1 if the close is strictly above the moving average, otherwise 0.

    Comparing in fixed point prevents rounding errors from triggering a signal on a constant price.
    """
    return when(to_fixed_point(close) * length > total, 1).otherwise(0)


def clipped_forward_return(window: WindowSpec) -> Column:
    """Compute the clipped return from this bar's open to the next bar's open."""
    return clipped_return(col("open"), lead("open").over(window), MAX_BAR_MOVE)


def strategy_return(position: Column, bar_return: Column) -> Column:
    """Compute a position's return. Adding zero normalizes -0.0 to 0.0 for flat positions."""
    return position * bar_return + 0.0


def with_positions(
    bars: DataFrame,
    sma_windows: Sequence[int],
    sizes: DataFrame | None = None,
    order_by: Sequence[str] = BAR_ORDER,
) -> DataFrame:
    """Return one row per bar and ``sma_window``, with the strategy's state and returns.

    Adds ``sma``, ``signal``, ``position``, ``entered``, ``is_first``, ``is_last``, ``bar_return``
    and ``strategy_return``. All window lengths share one shuffle and one sort. ``sizes`` can supply
    an upper bound on each market's bar ``count``, which is otherwise computed from the data.
    """
    lengths = sorted(set(sma_windows))
    if not lengths or lengths[0] < 1:
        raise ValueError("a moving average needs a length of at least 1")

    def compute_states(df: DataFrame, window: WindowSpec) -> DataFrame:
        totals = {f"_total_{n}": moving_total(window, n) for n in lengths}
        signals = {
            f"_signal_{n}": momentum_signal(col("close"), col(f"_total_{n}"), n)
            for n in lengths
        }
        lag_lead_columns = {
            "bar_return": clipped_forward_return(window),
            "is_first": lag("observed_at").over(window).isNull(),
            "is_last": lead("observed_at").over(window).isNull(),
        }

        def build_state(n: int) -> Column:
            position, prev_position = (
                lag(f"_signal_{n}", offset, 0).over(window) for offset in (1, 2)
            )
            return struct(
                lit(n).alias("sma_window"),
                moving_average(col(f"_total_{n}"), n).alias("sma"),
                col(f"_signal_{n}").alias("signal"),
                position.alias("position"),
                (position > prev_position).alias("entered"),
            )

        return (
            df.withColumn("_units", to_fixed_point(col("close")))
            .withColumns(totals | lag_lead_columns)
            .withColumns(signals)
            .withColumn("_states", array(*map(build_state, lengths)))
            .drop("_units", *totals, *signals)
        )

    states = apply_bounded_window(
        bars,
        ["market_id"],
        order_by,
        compute_states,
        before=lengths[-1] + 1,
        after=1,
        sizes=sizes,
    )
    exploded = states.select("*", inline("_states")).drop("_states")
    returns = strategy_return(col("position"), col("bar_return"))
    return exploded.withColumn("strategy_return", returns)


def _explode_bar_copies(bars: DataFrame, max_copies: int) -> DataFrame:
    """Explode each bar's ``copies`` into at most ``max_copies`` numbered rows with a ``weight``.

    Once a window contains only copies of one bar, further copies have a flat position and zero
    return until the last one. A single weighted row represents all of them, which keeps the result
    exact and bounds the row count for markets with many resolutions.
    """
    copies = col("copies")
    exploded = bars.withColumn(
        "copy", explode(sequence(lit(1), least(copies, lit(max_copies))))
    )
    is_overflow_row = (col("copy") == max_copies - 1) & (copies > max_copies)
    return exploded.withColumn(
        "weight", when(is_overflow_row, copies - max_copies + 1).otherwise(1)
    )


def compound_return(returns: Column) -> Column:
    """Return an aggregate for the compounded return, treating null returns as zero."""
    return product(1 + coalesce(returns, lit(0.0))) - 1


def buy_and_hold(close: Column) -> Column:
    """Return an aggregate for last close / first close - 1, or null if that is undefined."""
    first, last = (
        F.max(when(col(flag_col), close)) for flag_col in ("is_first", "is_last")
    )
    return finite_or_null(try_divide(last, first) - 1)


def sharpe_ratio(
    returns: Column, weight: Column, periods: int = TRADING_DAYS_PER_YEAR
) -> Column:
    """Return an aggregate for the annualized Sharpe ratio, or 0 if the returns do not vary.

    Uses the sample standard deviation. Only zero returns may have a weight above one; the extra
    observations are pooled in as a second sample.
    """
    row_count = count(returns)
    total_weight = F.sum(when(returns.isNotNull(), weight))
    unweighted_mean = avg(returns)
    mean = try_divide(unweighted_mean * row_count, total_weight)
    sum_squares = var_pop(returns) * row_count + unweighted_mean * mean * (
        total_weight - row_count
    )
    stddev = sqrt(try_divide(sum_squares, total_weight - 1))
    return coalesce(try_divide(mean, stddev) * math.sqrt(periods), lit(0.0))


def exposure(weight: Column) -> list[Column]:
    """Return aggregates for the total bar count and the number of bars with a long position."""
    return [F.sum(weight).alias("n_days"), F.sum("position").alias("n_long_days")]


def filter_eligible_series(results: DataFrame) -> DataFrame:
    """Keep markets with enough bars for one signal, one position and one return."""
    return results.filter(col("n_days") >= col("sma_window") + 2)


def backtest(
    bars: DataFrame,
    universe: DataFrame,
    sma_windows: Sequence[int] = (DEFAULT_SMA_WINDOW,),
) -> DataFrame:
    """Compute strategy metrics for each ``sma_window`` and market in a ``backtest_universe``.

    Bars released more than a day late are excluded.
    """
    max_copies = max(sma_windows) + 2
    eligible_bars = drop_late_bars(bars).join(universe, "instrument_id")
    projected = eligible_bars.select("market_id", *BAR_ORDER, "open", "close", "copies")
    sizes = universe.selectExpr(
        "market_id", f"count * least(copies, {max_copies}) AS count"
    )
    exploded = _explode_bar_copies(projected, max_copies)
    positions = with_positions(exploded, sma_windows, sizes, [*BAR_ORDER, "copy"])
    returns = col("strategy_return")
    weight = col("weight")
    results = positions.groupBy("market_id", "sma_window").agg(
        *exposure(weight),
        round_scaled(compound_return(returns), 4, half_even=True).alias(
            "cumulative_return"
        ),
        round_scaled(buy_and_hold(col("close")), 4, half_even=True).alias("bnh_return"),
        round_scaled(sharpe_ratio(returns, weight), 2, half_even=True).alias("sharpe"),
    )
    return filter_eligible_series(results)


def beat_rate() -> Column:
    """Return an aggregate for the fraction of markets that strictly outperform buy-and-hold."""
    outperform_count = count_if(col("cumulative_return") > col("bnh_return"))
    return try_divide(outperform_count, count("*"))
