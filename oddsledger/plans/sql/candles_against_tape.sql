SELECT c.price_bar_id, c.instrument_id, c.observed_at, c.close, count(*) AS trade_count,
    count(*) FILTER (t.price < c.low OR t.price > c.high) AS outside_trades,
    min(t.price) AS tape_low, max(t.price) AS tape_high,
    last(t.price ORDER BY t.observed_at, t.trade_id) AS tape_close,
    c.close - tape_close AS close_gap
FROM {{source_candles}} c JOIN {{monthly_unique_trades}} t ON t.instrument_id = c.instrument_id
    AND t.observed_at > c.observed_at - 86400 AND t.observed_at <= c.observed_at
WHERE t.price BETWEEN 0 AND 1
GROUP BY c.price_bar_id, c.instrument_id, c.observed_at, c.close
