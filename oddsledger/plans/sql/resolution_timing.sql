SELECT coalesce(category, '(uncategorized)') AS category, count(*) AS market_count,
    count(*) FILTER (delay < -1) AS early_count, count(*) FILTER (delay > 1) AS late_count,
    avg(delay) AS mean_delay_days, quantile_cont(delay, 0.5) AS median_delay_days,
    quantile_cont(delay, 0.9) AS p90_delay_days
FROM (
    SELECT category, (resolved_at - resolves_at_planned) / 86400 AS delay
    FROM prediction_markets JOIN {{first_resolutions}} USING (market_id)
    WHERE resolves_at_planned <> 0
)
GROUP BY 1
