WITH finishes AS (
    SELECT market_id, make_timestamp(max(released_at) * 1000000)::DATE AS day,
        year(day) || '-Q' || quarter(day) AS finished
    FROM (SELECT market_id, released_at FROM resolutions UNION ALL SELECT market_id, released_at
        FROM {{source_candles}})
    GROUP BY market_id
),
results AS (
    SELECT * FROM {{backtest_window_sweep}} JOIN finishes USING (market_id)
    QUALIFY count(*) OVER (PARTITION BY market_id) = 5
)
SELECT quarter, sma_window,
    count(*) FILTER (finished < quarter) AS train_markets,
    avg(cumulative_return) FILTER (finished < quarter) AS train_return,
    count(*) FILTER (finished = quarter) AS test_markets,
    avg(cumulative_return) FILTER (finished = quarter) AS test_return
FROM (SELECT DISTINCT finished AS quarter FROM results) JOIN results ON finished <= quarter
GROUP BY quarter, sma_window
HAVING train_markets > 0
QUALIFY row_number() OVER (
    PARTITION BY quarter ORDER BY sum(cumulative_return::DECIMAL(38, 4))
        FILTER (finished < quarter) DESC, sma_window
) = 1
