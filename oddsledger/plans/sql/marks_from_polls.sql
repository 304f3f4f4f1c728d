SELECT poll_id, instrument_id, floor(epoch(polled_at))::BIGINT AS observed_at, price,
    lag(price) OVER (PARTITION BY instrument_id ORDER BY polled_at, poll_id) AS previous_price,
    0::DOUBLE AS size, NULL::VARCHAR AS side, true AS derived,
    'last_price_change' AS derivation_method
FROM {{valid_polls}}
QUALIFY price IS DISTINCT FROM previous_price
