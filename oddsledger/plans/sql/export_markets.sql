WITH outcome_lists AS (
    SELECT market_id, to_json(list(
        struct_pack(instrument_id, label, payoff_on_resolve, sort_order)
        ORDER BY sort_order NULLS LAST, instrument_id
    ))::VARCHAR AS outcomes
    FROM {{export_outcomes}}
    GROUP BY market_id
),
with_iso_times AS (
    SELECT * EXCLUDE (resolved_at, released_at, received_at),
        strftime(make_timestamp(COLUMNS('.*_at$') * 1000000), '%Y-%m-%dT%H:%M:%S.000Z') AS "\0"
    FROM {{first_resolutions}}
),
nested_resolutions AS (
    SELECT market_id, to_json(struct_pack(
        resolution_id, resolved_at, released_at, received_at, winning_outcome_instrument_id,
        resolution_source, evidence_uri, schema_version, normalizer_version
    ))::VARCHAR AS resolution
    FROM with_iso_times
)
SELECT market_id, period, 'example' AS venue, title, category, market_kind,
    if(resolution IS NULL, 'open', 'resolved') AS status, resolution_rule,
    strftime(make_timestamp(nullif(resolves_at_planned, 0) * 1000000), '%Y-%m-%dT%H:%M:%S.000Z')
        AS resolves_at_planned,
    created_at, total_volume_usd, false AS derived, coalesce(external_ids, '{}') AS external_ids,
    coalesce(outcomes, '[]') AS outcomes, resolution
FROM {{source_markets}}
LEFT JOIN {{market_id_maps}} USING (market_id)
LEFT JOIN outcome_lists USING (market_id)
LEFT JOIN nested_resolutions USING (market_id)
