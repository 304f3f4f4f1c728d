SELECT instrument_id, day + 1 AS gap_start,
    lead(day) OVER (PARTITION BY instrument_id ORDER BY day) - 1 AS gap_end,
    (gap_end - day)::INT AS missing_days, market_id
FROM (SELECT DISTINCT instrument_id, market_id, make_timestamp(observed_at * 1000000)::DATE AS day
    FROM {{source_candles}})
QUALIFY missing_days > 0
