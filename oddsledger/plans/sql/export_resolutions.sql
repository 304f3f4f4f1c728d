SELECT resolution_id, period, market_id, 'example' AS venue, winning_outcome_instrument_id,
    winning_outcome_label, resolution_source, evidence_uri, normalizer_version, manifest_id,
    resolved_at,
    released_at, received_at, schema_version, coalesce(external_ids, '{}') AS external_ids
FROM {{labelled_resolutions}} LEFT JOIN {{market_id_maps}} USING (market_id)
