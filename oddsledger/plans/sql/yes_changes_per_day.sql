WITH closes AS {{closes_per_day}}
SELECT a.instrument_id, a.market_id, m.category, a.day,
    (a.exact_close - b.exact_close)::DOUBLE AS change
FROM closes a
JOIN closes b ON a.instrument_id = b.instrument_id AND a.day = b.day + 1
JOIN prediction_markets m ON m.market_id = a.market_id
WHERE market_kind = 'binary' AND a.outcome_label ILIKE '%yes%'
