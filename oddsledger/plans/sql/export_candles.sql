SELECT period, instrument_id, market_id, outcome_label, 'example' AS venue, '1d' AS bar_period,
    currency,
    NULL::VARCHAR AS derivation_method, normalizer_version, manifest_id, observed_at,
    source_timestamp,
    received_at, released_at, open, high, low, close, volume, false AS derived, schema_version,
    coalesce(external_ids, '{}') AS external_ids
FROM {{source_candles}} LEFT JOIN {{instrument_id_maps}} USING (instrument_id)
