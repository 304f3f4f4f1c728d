SELECT r.market_id, count(*) AS resolution_count,
    count(DISTINCT winning_outcome_instrument_id) AS distinct_winners,
    count(*) FILTER (o.market_id <> r.market_id) AS foreign_winners,
    min(resolved_at) AS first_resolved_at, max(resolved_at) AS last_resolved_at
FROM resolutions r
LEFT JOIN prediction_outcomes o ON o.instrument_id = r.winning_outcome_instrument_id
GROUP BY r.market_id
HAVING resolution_count > 1 OR foreign_winners > 0
