WITH candles AS {{source_candles}},
spot AS (SELECT market_id FROM candles GROUP BY market_id
    ORDER BY count(*) DESC, market_id LIMIT 5 OFFSET 100)
SELECT instrument_id, market_id, count(*) AS source_bars,
    count(*) FILTER (observed_at <= 1781195416) AS published_bars,
    make_timestamp(min(observed_at) * 1000000)::DATE AS first_date,
    make_timestamp(max(observed_at) * 1000000)::DATE AS last_date,
    min(close) AS min_close, max(close) AS max_close, source_bars = published_bars AS matches,
    market_id IN (SELECT market_id FROM spot) AS spot_check
FROM candles
GROUP BY instrument_id, market_id
