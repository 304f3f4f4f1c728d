SELECT c.*, r.resolution_id
FROM (SELECT * FROM {{binary_yes_candles}} QUALIFY count(*) OVER (PARTITION BY market_id) >= 30) c
JOIN resolutions r USING (market_id)
