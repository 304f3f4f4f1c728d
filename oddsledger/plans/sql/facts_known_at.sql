SELECT table_name, row_id, instrument_id, event_at, released_at, price
FROM {{source_facts}}
WHERE released_at <= 1767225600
