WITH changes AS {{yes_changes_per_day}}
SELECT coalesce(c.category, '(uncategorized)') AS category,
    count(DISTINCT c.market_id) AS market_count,
    count(*) AS change_count, avg((c.change = 0)::INT) AS flat_share,
    avg(abs(c.change)) AS mean_abs_change,
    stddev_samp(c.change) AS volatility,
    if(count(DISTINCT p.change) > 1 AND count(DISTINCT c.change) FILTER (p.change IS NOT NULL) > 1,
       corr(c.change, p.change), NULL) AS autocorrelation
FROM changes c LEFT JOIN changes p ON p.instrument_id = c.instrument_id AND p.day = c.day - 1
GROUP BY 1
