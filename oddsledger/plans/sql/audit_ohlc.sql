SELECT count(*) AS candle_count,
    count(*) FILTER (high < low) AS high_below_low,
    count(*) FILTER (high < open) AS high_below_open,
    count(*) FILTER (high < close) AS high_below_close,
    count(*) FILTER (low > open) AS low_above_open,
    count(*) FILTER (low > close) AS low_above_close,
    count(*) FILTER (volume < 0) AS negative_volume,
    count(*) FILTER (open NOT BETWEEN 0 AND 1) AS open_out_of_range,
    count(*) FILTER (high NOT BETWEEN 0 AND 1) AS high_out_of_range,
    count(*) FILTER (low NOT BETWEEN 0 AND 1) AS low_out_of_range,
    count(*) FILTER (close NOT BETWEEN 0 AND 1) AS close_out_of_range,
    count(*) FILTER (
        high < greatest(open, low, close) OR low > least(open, close)
        OR least(open, high, low, close, volume) < 0 OR greatest(open, high, low, close) > 1
    ) AS bad_candles,
    min(least(open, high, low, close)) AS min_price,
    max(greatest(open, high, low, close)) AS max_price
FROM {{source_candles}}
