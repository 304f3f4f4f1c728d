SELECT table_name, count(row_id) AS row_count,
    count(*) FILTER (released_at < event_at) AS released_early,
    row_count - count(event_at) AS null_event_time,
    row_count - count(source_timestamp) AS null_source_timestamp,
    row_count - count(received_at) AS null_received_at,
    row_count - count(released_at) AS null_released_at
FROM (VALUES ('candles_1d'), ('resolutions'), ('trades')) names(table_name)
LEFT JOIN {{source_facts}} USING (table_name)
GROUP BY table_name
