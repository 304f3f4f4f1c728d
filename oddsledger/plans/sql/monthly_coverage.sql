SELECT period AS month, count(*) AS bar_count, count(DISTINCT market_id) AS unique_markets
FROM {{source_candles}}
GROUP BY period
