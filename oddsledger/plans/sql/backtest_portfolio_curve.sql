WITH days AS (
    SELECT make_timestamp(observed_at * 1000000)::DATE AS day, count(*) AS n_bars,
        sum("position")::BIGINT AS n_long,
        avg(strategy_return) AS daily_return
    FROM {{momentum_signals}}
    WHERE strategy_return IS NOT NULL
    GROUP BY day
)
SELECT *, greatest(1, max(equity) OVER (ORDER BY day)) AS peak_equity,
    round(1 - equity / peak_equity, 10) AS drawdown
FROM (SELECT *, product(1 + daily_return) OVER (ORDER BY day) AS equity FROM days)
