WITH clusters AS (
    SELECT 'candles_1d' AS table_name, count(*) AS copies FROM {{source_candles}}
    GROUP BY instrument_id, observed_at
    UNION ALL SELECT 'markets', count(*) FROM prediction_markets GROUP BY market_id
    UNION ALL SELECT 'resolutions', count(*) FROM resolutions GROUP BY resolution_id
    UNION ALL SELECT 'trades', count(*) FROM trades WHERE external_trade_id IS NOT NULL
    GROUP BY external_trade_id
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
    row_count - distinct_keys AS surplus_rows, count(*) FILTER (copies > 1) AS duplicated_keys,
    coalesce(max(copies), 0) AS largest_cluster
FROM (VALUES ('candles_1d'), ('markets'), ('resolutions'), ('trades')) names(table_name)
LEFT JOIN clusters USING (table_name)
GROUP BY table_name
