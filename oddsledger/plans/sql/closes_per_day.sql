SELECT instrument_id, market_id, outcome_label, make_timestamp(observed_at * 1000000)::DATE AS day,
    close,
    close::DECIMAL(18, 10) AS exact_close
FROM {{source_candles}}
WHERE close BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY instrument_id, day
    ORDER BY observed_at DESC, price_bar_id DESC) = 1
