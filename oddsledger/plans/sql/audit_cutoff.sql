SELECT table_name, count(*) FILTER (event_at > 1781195416) AS after_cutoff,
    count(*) FILTER (event_at <= 1781195416) AS at_or_before,
    count(*) FILTER (event_at <= 1781195416 AND received_at > 1781195416) AS arrived_after
FROM (VALUES ('candles_1d'), ('resolutions'), ('trades')) names(table_name)
LEFT JOIN {{source_facts}} USING (table_name)
GROUP BY table_name
