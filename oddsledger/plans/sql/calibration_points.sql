WITH results AS (SELECT * FROM {{labelled_resolutions}} WHERE winning_outcome_label IS NOT NULL),
prices AS (
    SELECT market_id, first(close ORDER BY observed_at DESC, instrument_id DESC, price_bar_id DESC)
        AS last_price
    FROM {{binary_yes_candles}} c
    WHERE observed_at <= (SELECT max(resolved_at) FROM results r WHERE r.market_id = c.market_id)
    GROUP BY market_id
)
SELECT resolution_id, market_id, last_price,
    contains(lower(winning_outcome_label), 'yes')::INT AS yes_won,
    trunc(last_price::DECIMAL(18, 10), 1)::DOUBLE AS price_bucket
FROM results JOIN prices USING (market_id)
WHERE last_price BETWEEN 0.01 AND 0.99
