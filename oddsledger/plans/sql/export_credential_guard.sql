WITH outcome_lists AS (SELECT market_id, list([instrument_id, label]) AS outcomes
    FROM prediction_outcomes GROUP BY ALL),
records AS (
    SELECT 'markets' AS table_name, to_json((
        market_id, title, category, market_kind, resolution_rule, created_at, external_ids,
        outcomes,
        resolution_id, winning_outcome_instrument_id, resolution_source, evidence_uri,
        normalizer_version
    )) AS record
    FROM prediction_markets
    LEFT JOIN {{market_id_maps}} USING (market_id)
    LEFT JOIN outcome_lists USING (market_id)
    LEFT JOIN {{first_resolutions}} USING (market_id)
    UNION ALL SELECT 'outcomes', to_json(r) FROM {{export_outcomes}} r
    UNION ALL SELECT 'candles_1d', to_json(r) FROM {{export_candles}} r
    UNION ALL SELECT 'resolutions', to_json(r) FROM {{export_resolutions}} r
    UNION ALL SELECT 'trades', to_json(r) FROM {{export_trades}} r
)
SELECT table_name, count(*) FILTER (contains(record::VARCHAR, 'example-service-key-0000'))
    AS offending_rows,
    offending_rows > 0 AS aborted, if(offending_rows > 0, 0, count(record)) AS completed_rows
FROM (VALUES ('markets'), ('outcomes'), ('candles_1d'), ('resolutions'),
    ('trades')) names(table_name)
LEFT JOIN records USING (table_name)
GROUP BY table_name
