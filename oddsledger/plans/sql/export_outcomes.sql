SELECT instrument_id, coalesce(m.period, '1970-01') AS period, market_id, 'example' AS venue, label,
    if(isfinite(payoff_on_resolve), payoff_on_resolve, NULL) AS payoff_on_resolve, false AS derived,
    sort_order
FROM prediction_outcomes LEFT JOIN {{source_markets}} m USING (market_id)
