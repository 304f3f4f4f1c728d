SELECT (row_number() OVER (ORDER BY total_volume_usd DESC, market_id))::INT AS rank, market_id,
    title, category,
    if(market_id IN (SELECT market_id FROM resolutions), 'resolved', 'open') AS status,
    round(total_volume_usd / 1e4) / 100 AS volume_m_usd
FROM {{source_markets}}
WHERE total_volume_usd IS NOT NULL
QUALIFY rank <= 10
