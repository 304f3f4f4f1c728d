SELECT * REPLACE (
    if(isfinite(open), open, NULL) AS open,
    if(isfinite(high), high, NULL) AS high,
    if(isfinite(low), low, NULL) AS low,
    if(isfinite(close), close, NULL) AS close,
    if(isfinite(volume), volume, NULL) AS volume
), strftime(make_timestamp(observed_at * 1000000), '%Y-%m') AS period
FROM price_bars
WHERE bar_period = '1 day'
