SELECT instrument_id,
    to_json(map(list(kind ORDER BY kind), list(value ORDER BY kind)))::VARCHAR AS external_ids
FROM (SELECT instrument_id, external_id_kind AS kind, max(external_id_value) AS value
    FROM provider_instrument_ids GROUP BY ALL)
GROUP BY instrument_id
