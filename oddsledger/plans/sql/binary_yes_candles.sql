SELECT c.*, m.title, m.category
FROM {{source_candles}} c JOIN prediction_markets m USING (market_id)
WHERE market_kind = 'binary' AND outcome_label ILIKE '%yes%'
