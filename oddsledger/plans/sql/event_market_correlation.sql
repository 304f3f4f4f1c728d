WITH changes AS {{yes_changes_per_day}},
siblings AS (
    SELECT DISTINCT a.market_id AS market_a, b.market_id AS market_b
    FROM provider_market_ids a JOIN provider_market_ids b USING (external_id_kind,
        external_id_value)
    WHERE external_id_kind = 'event_id' AND a.market_id <> b.market_id
)
SELECT a.instrument_id AS instrument_a, b.instrument_id AS instrument_b, market_a, market_b,
    count(*) AS common_days,
    if(count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1,
        round(corr(a.change, b.change), 10), NULL) AS correlation
FROM siblings
JOIN changes a ON a.market_id = market_a
JOIN changes b ON b.market_id = market_b AND a.day = b.day AND a.instrument_id < b.instrument_id
GROUP BY ALL
HAVING count(*) >= 20
