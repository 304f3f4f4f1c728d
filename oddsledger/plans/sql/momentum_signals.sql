WITH averaged AS (
    SELECT *, if(count(close) OVER frame = 14, sum(close::DECIMAL(25, 10)) OVER frame, NULL)
        AS total,
        lead(open) OVER series / open - 1 AS move
    FROM {{binary_yes_candles}}
    WHERE released_at <= observed_at + 86400
    WINDOW series AS (PARTITION BY market_id ORDER BY observed_at, instrument_id, price_bar_id),
        frame AS (PARTITION BY market_id
            ORDER BY observed_at, instrument_id, price_bar_id ROWS 13 PRECEDING)
),
signalled AS (SELECT *, coalesce(close::DECIMAL(25, 10) * 14 > total, false)::INT AS signal
    FROM averaged)
SELECT price_bar_id, market_id, observed_at, close, total / 14 AS sma, signal,
    lag(signal, 1, 0) OVER (PARTITION BY market_id
        ORDER BY observed_at, instrument_id, price_bar_id) AS position,
    if(NOT isnan(move), greatest(least(move, 0.5), -0.5), NULL) AS bar_return,
    "position" * bar_return + 0.0 AS strategy_return
FROM signalled
