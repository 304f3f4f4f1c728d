SELECT market_id, day, market_kind, outcome_count, sum(exact_close)::DOUBLE AS price_sum,
    first(instrument_id ORDER BY close DESC, instrument_id) AS favourite_instrument_id
FROM {{closes_per_day}}
JOIN prediction_markets USING (market_id)
JOIN (SELECT market_id, count(*) AS outcome_count FROM prediction_outcomes
    GROUP BY market_id) USING (market_id)
GROUP BY ALL
HAVING outcome_count >= 2 AND count(*) = outcome_count AND abs(sum(exact_close) - 1) > 0.05
