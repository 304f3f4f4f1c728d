SELECT instrument_id, observed_at, count(*) AS versions,
    min(released_at) AS first_released_at, max(released_at) AS last_released_at,
    first(close ORDER BY released_at NULLS LAST, price_bar_id) AS first_close,
    last(close ORDER BY released_at NULLS LAST, price_bar_id) AS last_close,
    count(DISTINCT [open, high, low, close, volume]) > 1 AS revised
FROM {{source_candles}}
GROUP BY instrument_id, observed_at
HAVING versions > 1
