SELECT 'candles_1d' AS table_name, price_bar_id AS row_id, instrument_id, observed_at AS event_at,
    period,
    source_timestamp, received_at, released_at, close AS price, price_bar_id AS event_key
FROM {{source_candles}}
UNION ALL
SELECT 'resolutions', resolution_id, winning_outcome_instrument_id, resolved_at, period,
    0, received_at, released_at, NULL, resolution_id
FROM {{labelled_resolutions}}
UNION ALL
SELECT 'trades', trade_id, instrument_id, observed_at, period,
    source_timestamp, received_at, released_at, price, event_key
FROM {{source_trades}}
