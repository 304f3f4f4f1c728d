WITH candidates AS (
    SELECT 'markets' AS table_name, 'kept' AS fate FROM prediction_markets
    UNION ALL SELECT 'outcomes', 'kept' FROM prediction_outcomes
    UNION ALL SELECT 'candles_1d', 'orphan'
    FROM {{source_daily_bars}} ANTI JOIN prediction_outcomes USING (instrument_id)
    UNION ALL
    SELECT table_name, CASE
        WHEN event_at > 1781195416 THEN 'late'
        WHEN row_number() OVER (PARTITION BY table_name, period, event_key
            ORDER BY event_at) > 1 THEN 'repeat'
        ELSE 'kept' END
    FROM {{source_facts}}
)
SELECT table_name, count(fate) AS source_rows, count(*) FILTER (fate = 'kept') AS published_rows,
    source_rows - published_rows AS delta, count(*) FILTER (fate = 'orphan') AS orphan_rows,
    count(*) FILTER (fate = 'late') AS after_cutoff,
    count(*) FILTER (fate = 'repeat') AS duplicate_rows,
    if(delta = 0, 'PASS', 'EXPLAINED') AS status
FROM (VALUES ('markets'), ('outcomes'), ('candles_1d'), ('resolutions'),
    ('trades')) names(table_name)
LEFT JOIN candidates USING (table_name)
GROUP BY table_name
