"""Backtests of the momentum strategy and user-defined strategies across all markets."""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    product,
    stddev_samp,
    try_sum,
    when,
)

from oddsledger.functions.dates import epoch_to_date, epoch_to_quarter
from oddsledger.functions.numbers import clipped_return
from oddsledger.operators.backtest import (
    DEFAULT_SMA_WINDOW,
    MAX_BAR_MOVE,
    backtest,
    backtest_universe,
    beat_rate,
    compound_return,
    filter_eligible_series,
    exposure,
    market_bar_counts,
    time_range,
    with_positions,
)
from oddsledger.operators.checks import total
from oddsledger.operators.markets import BAR_ORDER
from oddsledger.operators.normalize import filter_daily_bars
from oddsledger.operators.relational import first_per_key, top_k
from oddsledger.operators.series import (
    SeriesSummarizer,
    exact_quantiles,
    cumulative_window,
    summarize_series,
)
from oddsledger.operators.temporal import drop_late_bars
from oddsledger.plans import views
from oddsledger.schemas import SOURCE_DAILY_PERIOD
from oddsledger.session import checkpoint, materialize
from oddsledger.sources.tables import SourceLike, Sources, as_sources

SWEEP_WINDOWS = (3, 7, 14, 21, 28)
BUY_THE_DIP_METRICS = (
    "n_days bigint, n_long_days bigint, profit_per_share double, max_drawdown double"
)

_METRICS = ("n_days", "cumulative_return", "bnh_return", "sharpe", "n_long_days")


def _build_universe(sources: Sources) -> DataFrame:
    bars = filter_daily_bars(sources["price_bars"])
    return backtest_universe(
        bars, views.get_yes_instruments(sources), sources["resolutions"]
    )


def _run_backtests(sources: Sources, sma_windows: Sequence[int]) -> DataFrame:
    return backtest(
        filter_daily_bars(sources["price_bars"]),
        materialize(_build_universe(sources)),
        sma_windows,
    )


def _compute_positions(
    sources: Sources, candles: DataFrame, sma_window: int
) -> DataFrame:
    """Compute positions for the given YES candles, excluding any not released within a day."""
    bar_counts = market_bar_counts(
        filter_daily_bars(sources["price_bars"]), views.get_instruments(sources)
    )
    bars = drop_late_bars(candles).select("market_id", *BAR_ORDER, "open", "close")
    return with_positions(bars, [sma_window], bar_counts)


def backtest_universe_profile(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the bar count, market count and time range of the backtest universe."""
    markets = (
        _build_universe(as_sources(spark, source)).drop("instrument_id").distinct()
    )
    return markets.agg(
        total(col("count") * col("copies")).alias("bar_count"),
        count("*").alias("market_count"),
        *time_range(),
    )


def momentum_backtest(
    spark: SparkSession, source: SourceLike, sma_window: int = DEFAULT_SMA_WINDOW
) -> DataFrame:
    """Compute the strategy's return, Sharpe ratio and exposure for each resolved binary market."""
    sources = as_sources(spark, source)
    markets = sources["prediction_markets"].select("market_id", "title", "category")
    results = _run_backtests(sources, [sma_window]).join(markets, "market_id")
    return results.select(*markets.columns, *_METRICS)


def backtest_leaderboard(
    spark: SparkSession, source: SourceLike, k: int = 10
) -> DataFrame:
    """Return the top ``k`` markets by the strategy's cumulative return."""
    results = momentum_backtest(spark, source).drop("n_long_days")
    top_markets = top_k(results, [desc("cumulative_return"), "market_id"], k)
    return top_markets.select("rank", *results.columns)


def compute_metric_quartiles(
    results: DataFrame, column: str = "cumulative_return"
) -> DataFrame:
    """Compute a metric's exact quartiles per ``sma_window``. Empty input yields no rows."""
    quartiles = {"p25_return": 0.25, "median_return": 0.5, "p75_return": 0.75}
    return exact_quantiles(results, ["sma_window"], column, quartiles)


def backtest_summary(
    spark: SparkSession, source: SourceLike, sma_window: int = DEFAULT_SMA_WINDOW
) -> DataFrame:
    """Summarize all markets in one row: means, return distribution and win rate vs buy-and-hold."""
    results = checkpoint(_run_backtests(as_sources(spark, source), [sma_window]))
    returns = col("cumulative_return")
    overall = results.agg(
        F.max("sma_window").alias("sma_window"),
        count("*").alias("market_count"),
        avg("sharpe").alias("mean_sharpe"),
        avg(returns).alias("mean_return"),
        stddev_samp(returns).alias("std_return"),
        F.min(returns).alias("min_return"),
        F.max(returns).alias("max_return"),
        beat_rate().alias("beat_rate"),
    )
    stat_columns = [
        f"{stat}_return"
        for stat in ("mean", "std", "min", "p25", "median", "p75", "max")
    ]
    summary = overall.join(compute_metric_quartiles(results), "sma_window", "left")
    return summary.select("market_count", "mean_sharpe", *stat_columns, "beat_rate")


def backtest_window_sweep(
    spark: SparkSession, source: SourceLike, sma_windows: Sequence[int] = SWEEP_WINDOWS
) -> DataFrame:
    """Run the backtest for several moving-average windows in a single pass over the bars."""
    results = _run_backtests(as_sources(spark, source), sma_windows)
    return results.select("sma_window", "market_id", *_METRICS)


def _get_final_release_quarters(sources: Sources) -> DataFrame:
    """Return the quarter of each market's latest ``released_at`` across bars and resolutions."""
    latest_bar_releases = (
        filter_daily_bars(sources["price_bars"])
        .groupBy("instrument_id")
        .agg(F.max("released_at").alias("released_at"))
        .join(views.get_instruments(sources), "instrument_id")
    )
    return (
        sources["resolutions"]
        .select("market_id", "released_at")
        .unionByName(latest_bar_releases.drop("instrument_id"))
        .dropna()
        .groupBy("market_id")
        .agg(epoch_to_quarter(F.max("released_at")).alias("quarter"))
    )


def backtest_walk_forward(
    spark: SparkSession, source: SourceLike, sma_windows: Sequence[int] = SWEEP_WINDOWS
) -> DataFrame:
    """Select each quarter's SMA window on markets that ended earlier and test it out of sample."""
    sources = as_sources(spark, source)
    quarterly_results = (
        _run_backtests(sources, sma_windows)
        .where(col("n_days") >= max(sma_windows) + 2)
        .join(_get_final_release_quarters(sources), "market_id")
        .groupBy("quarter", "sma_window")
        .agg(
            count("*").alias("test_markets"),
            F.sum("cumulative_return").alias("test_total"),
            # Sum as decimals so that floating-point error cannot break ties between windows.
            try_sum(col("cumulative_return").try_cast("decimal(38, 4)")).alias(
                "exact_total"
            ),
        )
    )
    training_window = cumulative_window(["sma_window"], ["quarter"], inclusive=False)
    candidates = quarterly_results.withColumns(
        {
            "train_markets": F.sum("test_markets").over(training_window),
            "train_total": F.sum("test_total").over(training_window),
            "score": try_sum("exact_total").over(training_window),
        }
    ).where(col("train_markets") > 0)
    return first_per_key(
        candidates, ["quarter"], [desc("score"), "sma_window"]
    ).selectExpr(
        "quarter",
        "sma_window",
        "train_markets",
        "train_total / train_markets AS train_return",
        "test_markets",
        "test_total / test_markets AS test_return",
    )


def momentum_signals(
    spark: SparkSession, source: SourceLike, sma_window: int = DEFAULT_SMA_WINDOW
) -> DataFrame:
    """Compute the SMA, signal, position and return for each YES bar, including open markets."""
    sources = as_sources(spark, source)
    return _compute_positions(
        sources, views.get_yes_candles(sources), sma_window
    ).select(
        "price_bar_id",
        "market_id",
        "observed_at",
        "close",
        "sma",
        "signal",
        "position",
        "bar_return",
        "strategy_return",
    )


def backtest_to_resolution(
    spark: SparkSession, source: SourceLike, sma_window: int = DEFAULT_SMA_WINDOW
) -> DataFrame:
    """Backtest the strategy, exiting at the close of the last bar before the first resolution."""
    sources = as_sources(spark, source)
    settlement_times = views.get_settlement_times(sources)
    candles = views.get_yes_candles(sources, settlement_times)
    positions = _compute_positions(
        sources, candles.where("observed_at <= resolved_at"), sma_window
    )
    exit_return = clipped_return(col("open"), col("close"), MAX_BAR_MOVE)
    bar_return = when(col("is_last"), exit_return).otherwise(col("bar_return"))
    results = positions.groupBy("market_id", "sma_window").agg(
        *exposure(lit(1)),
        count_if("entered").alias("n_entries"),
        F.round(compound_return(col("position") * bar_return), 10).alias(
            "cumulative_return"
        ),
    )
    return settlement_times.join(
        filter_eligible_series(results).drop("sma_window"), "market_id"
    )


def backtest_portfolio_curve(
    spark: SparkSession, source: SourceLike, sma_window: int = DEFAULT_SMA_WINDOW
) -> DataFrame:
    """Compute an equal-weighted daily equity curve and its drawdowns across all binary markets."""
    daily_returns = (
        momentum_signals(spark, source, sma_window)
        .dropna(subset="strategy_return")
        .groupBy(epoch_to_date(col("observed_at")).alias("day"))
        .agg(
            count("*").alias("n_bars"),
            F.sum("position").alias("n_long"),
            avg("strategy_return").alias("daily_return"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    running_window = cumulative_window([], ["day"])
    return (
        daily_returns.withColumn(
            "equity", product(1 + col("daily_return")).over(running_window)
        )
        .withColumn(
            "peak_equity", greatest(F.max("equity").over(running_window), lit(1.0))
        )
        .withColumn("drawdown", F.round(1 - col("equity") / col("peak_equity"), 10))
    )


class _BuyTheDipStrategy:
    """Stateful strategy that trades one share of a single instrument, bar by bar."""

    def __init__(self) -> None:
        self.closes = deque(maxlen=10)
        self.observed_at = -math.inf
        self.dip_known_at = math.inf
        self.held = False

    def step(self, observed_at: int, released_at: int, close: float) -> float | None:
        """Process a bar and return the P&L since the previous close, or None with no position."""
        pnl = close - self.closes[-1] if self.held else None
        # To avoid lookahead, buy at the next close, and only if the dip's bar was released by then.
        self.held, self.observed_at = self.dip_known_at <= observed_at, observed_at
        self.closes.append(close)
        is_dip = len(self.closes) == 10 and round(max(self.closes) - close, 10) >= 0.05
        self.dip_known_at = released_at if is_dip else math.inf
        return pnl


def buy_the_dip(batches: Iterable[pd.DataFrame]) -> dict:
    """Example strategy: hold an outcome for a day after a close 0.05 or more below its 10-day high.

    Skips hourly bars, invalid closes, and bars that are out of order, unreleased or post-settlement.
    """
    strategies = defaultdict(_BuyTheDipStrategy)
    days = long_days = 0
    profit = peak_profit = max_drawdown = 0.0
    columns = (
        "instrument_id",
        "bar_period",
        "settled",
        "observed_at",
        "released_at",
        "close",
    )
    for batch in batches:
        for instrument_id, period, settled, observed_at, released_at, close in zip(
            *map(batch.get, columns)
        ):
            strategy = strategies[instrument_id]
            is_tradable = (
                period == SOURCE_DAILY_PERIOD and not settled and 0 <= close <= 1
            )
            if (
                not is_tradable
                or observed_at <= strategy.observed_at
                or math.isnan(released_at)
            ):
                continue
            days += 1
            if (pnl := strategy.step(observed_at, released_at, close)) is not None:
                long_days, profit = long_days + 1, profit + pnl
                peak_profit = max(peak_profit, profit)
                max_drawdown = max(max_drawdown, peak_profit - profit)
    return {
        "n_days": days,
        "n_long_days": long_days,
        "profit_per_share": round(profit, 10),
        "max_drawdown": round(max_drawdown, 10),
    }


def backtest_custom_strategy(
    spark: SparkSession,
    source: SourceLike,
    strategy: SeriesSummarizer = buy_the_dip,
    metrics: str = BUY_THE_DIP_METRICS,
    where: Column | str | None = None,
) -> DataFrame:
    """Apply a Python strategy function to each market's bars and return its metrics.

    ``strategy`` receives an iterator of pandas batches containing the bars of all outcomes, ordered
    by the time they became available, with unreleased bars last. Each bar also has its outcome's
    ``label`` and a ``settled`` flag, true if it closed after the first resolution. ``where`` filters
    the bars. The function returns a mapping matching the ``metrics`` schema, or None for no row.
    """
    sources = as_sources(spark, source)
    outcomes = sources["prediction_outcomes"].select(
        "instrument_id", "market_id", "label"
    )
    instruments = outcomes.join(
        views.get_settlement_times(sources), "market_id", "left"
    )
    is_settled = coalesce(col("observed_at") > col("resolved_at"), lit(False))
    bars = (
        sources["price_bars"]
        .join(instruments, "instrument_id")
        .select(
            *["market_id", "label", *BAR_ORDER, "bar_period", "released_at"],
            *["open", "high", "low", "close", "volume", is_settled.alias("settled")],
        )
    )
    # A bar is not available until it closes, even if its ``released_at`` is earlier.
    order_by = [
        col("released_at").isNull(),
        greatest("released_at", "observed_at"),
        *BAR_ORDER,
    ]
    filtered_bars = bars if where is None else bars.where(where)
    return summarize_series(filtered_bars, "market_id", order_by, strategy, metrics)
