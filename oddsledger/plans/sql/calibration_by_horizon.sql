WITH prices AS (
    SELECT horizon_days, market_id, contains(lower(winning_outcome_label), 'yes')::INT AS yes_won,
        first(close ORDER BY observed_at DESC, instrument_id DESC, price_bar_id DESC) AS price
    FROM {{binary_yes_candles}} c
    JOIN (SELECT *, unnest([0, 1, 7, 30]) AS horizon_days
        FROM {{first_resolutions}}) USING (market_id)
    WHERE winning_outcome_label IS NOT NULL AND c.released_at <= resolved_at - horizon_days * 86400
    GROUP BY ALL
)
SELECT horizon_days, (top - 10) || '-' || top || '%' AS bin, count(*) AS n_markets,
    avg(yes_won) AS yes_rate,
    avg(price) AS avg_price, avg((price - yes_won) ** 2) AS brier
FROM (SELECT *, ceil(price::DECIMAL(18, 10) * 10)::INT * 10 AS top FROM prices
    WHERE price BETWEEN 0.01 AND 0.99)
GROUP BY horizon_days, top
