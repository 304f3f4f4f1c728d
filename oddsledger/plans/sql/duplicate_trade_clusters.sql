SELECT external_trade_id, count(*) AS copies, count(DISTINCT period) AS months,
    first(trade_id ORDER BY received_at NULLS LAST, trade_id) AS kept_trade_id,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    count(DISTINCT (instrument_id, observed_at, price, size)) = 1 AS identical
FROM {{source_trades}}
WHERE external_trade_id IS NOT NULL
GROUP BY external_trade_id
HAVING copies > 1
