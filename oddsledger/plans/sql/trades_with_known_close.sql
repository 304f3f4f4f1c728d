SELECT trade_id, t.instrument_id, t.observed_at, price, price_bar_id,
    b.observed_at AS bar_observed_at, close AS known_close
FROM {{source_trades}} t
LEFT JOIN (SELECT * FROM {{source_daily_bars}} WHERE close BETWEEN 0 AND 1) b
    ON b.instrument_id = t.instrument_id AND b.released_at <= t.observed_at
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY b.observed_at DESC, price_bar_id DESC) = 1
