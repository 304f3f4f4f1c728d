SELECT * FROM {{source_trades}}
QUALIFY row_number() OVER (PARTITION BY period, event_key
    ORDER BY received_at NULLS LAST, trade_id) = 1
