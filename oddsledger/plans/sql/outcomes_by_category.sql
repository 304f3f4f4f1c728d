SELECT coalesce(category, '(uncategorized)') AS category, count(*) AS resolved_markets,
    count(*) FILTER (winning_outcome_label ILIKE '%yes%') AS yes_count,
    count(*) FILTER (winning_outcome_label ILIKE '%no%') AS no_count,
    round(1000 * yes_count / resolved_markets) / 10 AS yes_pct
FROM {{labelled_resolutions}} JOIN prediction_markets USING (market_id)
WHERE market_kind = 'binary' AND winning_outcome_label IS NOT NULL
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 15
