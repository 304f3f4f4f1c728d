WITH bars AS (
    SELECT market_id, open, close, close::DECIMAL(25, 10) AS exact_close,
        row_number() OVER (PARTITION BY market_id
            ORDER BY observed_at, instrument_id, price_bar_id, resolution_id) AS step
    FROM {{backtest_universe_bars}}
    WHERE released_at <= observed_at + 86400
),
signals AS (
    SELECT *, (count(close) OVER frame = sma_window
        AND exact_close * sma_window > sum(exact_close) OVER frame)::INT AS signal,
        lead(open) OVER series / open - 1 AS move
    FROM (SELECT *, unnest([3, 7, 14, 21, 28]) AS sma_window FROM bars)
    WINDOW series AS (PARTITION BY market_id, sma_window ORDER BY step),
        frame AS (PARTITION BY market_id, sma_window ORDER BY step ROWS sma_window - 1 PRECEDING)
),
earnings AS (
    SELECT *, lag(signal, 1, 0) OVER (PARTITION BY market_id, sma_window ORDER BY step) AS held,
        held * if(NOT isnan(move), greatest(least(move, 0.5), -0.5), NULL) AS earned
    FROM signals
),
metrics AS (
    SELECT sma_window, market_id, count(*) AS n_days, sum(held)::BIGINT AS n_long_days,
        product(1 + coalesce(earned, 0)) - 1 AS compounded,
        last(close ORDER BY step) / first(close ORDER BY step) - 1 AS holding,
        if(stddev_samp(earned) > 0, avg(earned) / stddev_samp(earned) * sqrt(252), 0) AS ratio
    FROM earnings
    GROUP BY ALL
)
SELECT sma_window, market_id, n_days,
    round_even(round(compounded * 1e10) / 1e6, 0) / 1e4 AS cumulative_return,
    if(isfinite(holding), round_even(round(holding * 1e10) / 1e6, 0) / 1e4, NULL) AS bnh_return,
    round_even(round(ratio * 1e10) / 1e8, 0) / 1e2 AS sharpe, n_long_days
FROM metrics
WHERE n_days >= sma_window + 2
