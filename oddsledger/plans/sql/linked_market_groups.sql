WITH RECURSIVE ids AS (SELECT DISTINCT *
    FROM provider_market_ids SEMI JOIN prediction_markets USING (market_id)),
links AS (
    SELECT DISTINCT a.market_id AS market_a, b.market_id AS market_b
    FROM ids a JOIN ids b USING (external_id_kind, external_id_value)
),
reach(market_id, other) AS (
    SELECT market_id, market_id FROM prediction_markets
    UNION
    SELECT market_id, market_b FROM reach JOIN links ON other = market_a
)
SELECT market_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY market_id
