WITH bars AS (
    SELECT *, make_timestamp(released_at * 1000000)::DATE AS released_on
    FROM {{source_candles}}
    WHERE released_at IS NOT NULL AND close BETWEEN 0 AND 1
),
days AS (
    SELECT instrument_id,
        unnest(generate_series(min(released_on), max(released_on), INTERVAL 1 DAY))::DATE AS day
    FROM bars GROUP BY instrument_id
)
SELECT instrument_id, day, market_id, close, observed_at,
    (day - make_timestamp(observed_at * 1000000)::DATE)::INT AS age_days
FROM days JOIN bars USING (instrument_id)
WHERE released_on <= day
QUALIFY row_number() OVER (PARTITION BY instrument_id, day
    ORDER BY observed_at DESC, price_bar_id DESC) = 1
