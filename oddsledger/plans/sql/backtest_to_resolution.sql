WITH held AS (
    SELECT s.market_id, resolved_at, s.position AS held,
        lag(s.position, 1, 0) OVER series AS held_before,
        if(lead(price_bar_id) OVER series IS NULL, b.close / b.open - 1, bar_return) AS move
    FROM {{momentum_signals}} s
    JOIN {{source_daily_bars}} b USING (price_bar_id)
    JOIN {{first_resolutions}} r ON r.market_id = s.market_id AND s.observed_at <= resolved_at
    WINDOW series AS (PARTITION BY s.market_id ORDER BY s.observed_at, instrument_id, price_bar_id)
)
SELECT market_id, resolved_at, count(*) AS n_days, sum(held)::BIGINT AS n_long_days,
    count(*) FILTER (held > held_before) AS n_entries,
    round(product(1 + held * if(NOT isnan(move), greatest(least(move, 0.5), -0.5), 0)) - 1, 10)
        AS cumulative_return
FROM held
GROUP BY ALL
HAVING count(*) >= 16
