WITH results AS (
    SELECT DISTINCT ON (market_id) * FROM resolutions
    WHERE released_at <= 1767225600
    ORDER BY resolved_at, resolution_id
),
last_bars AS (
    SELECT DISTINCT ON (instrument_id) * FROM {{source_daily_bars}}
    WHERE released_at <= 1767225600 AND close BETWEEN 0 AND 1
    ORDER BY observed_at DESC, price_bar_id DESC
)
SELECT instrument_id, market_id, label, if(resolution_id IS NULL, 'open', 'resolved') AS status,
    instrument_id = winning_outcome_instrument_id AS won, close AS last_close,
    observed_at AS last_observed_at
FROM prediction_outcomes
JOIN {{source_markets}} USING (market_id)
LEFT JOIN results USING (market_id)
LEFT JOIN last_bars USING (instrument_id)
WHERE created <= TIMESTAMP '2026-01-01'
