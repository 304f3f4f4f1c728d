SELECT trade_id, period, instrument_id, market_id, outcome_label, 'example' AS venue, side,
    external_trade_id,
    currency, if(derived, 'last_price_change', NULL) AS derivation_method, normalizer_version,
    manifest_id,
    observed_at, source_timestamp, received_at, released_at, price, size, derived, schema_version,
    coalesce(external_ids, '{}') AS external_ids
FROM {{source_trades}} LEFT JOIN {{instrument_id_maps}} USING (instrument_id)
