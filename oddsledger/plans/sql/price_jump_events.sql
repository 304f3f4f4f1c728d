WITH closes AS {{closes_per_day}}
SELECT c.instrument_id, c.day, c.market_id, p.close AS previous_close, c.close,
    (c.exact_close - p.exact_close)::DOUBLE AS jump, d.close AS close_after_1,
    w.close AS close_after_7
FROM closes c
JOIN closes p ON p.instrument_id = c.instrument_id AND p.day = c.day - 1
LEFT JOIN closes d ON d.instrument_id = c.instrument_id AND d.day = c.day + 1
LEFT JOIN closes w ON w.instrument_id = c.instrument_id AND w.day = c.day + 7
WHERE abs(c.exact_close - p.exact_close) >= 0.1
