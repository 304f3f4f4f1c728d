SELECT price_bar_id, instrument_id, observed_at, released_at, close, volume FROM {{source_candles}}
