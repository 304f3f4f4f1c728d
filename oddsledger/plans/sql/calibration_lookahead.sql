WITH priced AS (
    SELECT coalesce(category, '(uncategorized)') AS category, market_id,
        (winning_outcome_label ILIKE '%yes%')::INT AS yes_won,
        last(close ORDER BY observed_at, instrument_id, price_bar_id)
            FILTER (observed_at <= resolved_at) AS observed,
        last(close ORDER BY observed_at, instrument_id, price_bar_id)
            FILTER (c.released_at <= resolved_at) AS released
    FROM {{binary_yes_candles}} c JOIN {{first_resolutions}} r USING (market_id)
    WHERE winning_outcome_label IS NOT NULL
    GROUP BY ALL
)
SELECT category, count(*) AS market_count,
    count(*) FILTER (observed <> released) AS repriced_markets,
    avg((observed - yes_won) ** 2) AS observed_brier,
    avg((released - yes_won) ** 2) AS released_brier
FROM priced
WHERE observed BETWEEN 0 AND 1 AND released BETWEEN 0 AND 1
GROUP BY category
