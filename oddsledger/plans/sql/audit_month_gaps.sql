WITH months AS (SELECT DISTINCT table_name, period, (period || '-01')::DATE AS day
    FROM {{source_facts}}),
calendar AS (
    SELECT table_name, strftime(unnest(generate_series(min(day), max(day), INTERVAL 1 MONTH)),
        '%Y-%m') AS missing_month
    FROM months GROUP BY table_name
)
SELECT table_name, missing_month, max(period) FILTER (period < missing_month) AS previous_month,
    min(period) FILTER (period > missing_month) AS next_month
FROM calendar JOIN months USING (table_name)
GROUP BY ALL
HAVING bool_and(period <> missing_month)
