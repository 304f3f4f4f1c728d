SELECT * FROM {{labelled_resolutions}}
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY resolved_at, resolution_id) = 1
