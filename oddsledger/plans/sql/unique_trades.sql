SELECT DISTINCT ON (event_key) * FROM {{source_trades}} ORDER BY received_at NULLS LAST, trade_id
