SELECT trade_id, instrument_id, market_id, outcome_label, external_trade_id, observed_at,
    released_at, price, size, side
FROM {{monthly_unique_trades}}
WHERE NOT derived
