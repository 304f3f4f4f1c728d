WITH RECURSIVE pairs AS {{monthly_correlations}},
links AS (SELECT DISTINCT market_a, market_b FROM pairs
    WHERE same_category AND abs(correlation) >= 0.9),
reach(market_id, other) AS (
    SELECT DISTINCT market_a, market_a FROM pairs
    UNION
    SELECT market_id, market_b FROM reach JOIN links ON other = market_a
)
SELECT market_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY market_id
