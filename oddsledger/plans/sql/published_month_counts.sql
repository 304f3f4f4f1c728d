SELECT 'markets' AS table_name, period, count(*) AS row_count FROM {{source_markets}} GROUP BY ALL
UNION ALL
SELECT 'outcomes', period, count(*) FROM {{export_outcomes}} GROUP BY ALL
UNION ALL
SELECT table_name, period, count(DISTINCT event_key) FROM {{source_facts}}
WHERE event_at <= 1781195416 GROUP BY ALL
