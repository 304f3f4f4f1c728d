SELECT table_name, period,
    count(DISTINCT event_key) FILTER (received_at <= 1781195416) AS first_rows,
    count(DISTINCT event_key) AS second_rows,
    CASE first_rows WHEN 0 THEN 'new' WHEN second_rows THEN 'same' ELSE 'grown' END AS change
FROM {{source_facts}}
GROUP BY table_name, period
