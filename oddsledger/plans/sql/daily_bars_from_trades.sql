SELECT instrument_id, make_timestamp(observed_at * 1000000)::DATE AS day,
    first(price ORDER BY observed_at, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY observed_at, trade_id) AS close, coalesce(sum(size), 0) AS volume,
    count(*) AS trade_count, count(*) FILTER (derived) AS mark_count,
    greatest(max(released_at), (floor(max(observed_at) / 86400)::BIGINT + 1) * 86400) AS released_at
FROM {{unique_trades}}
WHERE price BETWEEN 0 AND 1
GROUP BY instrument_id, day
