SELECT t.* REPLACE (if(isfinite(price), price, NULL) AS price,
    if(isfinite(size), size, NULL) AS size),
    strftime(make_timestamp(observed_at * 1000000), '%Y-%m') AS period,
    coalesce(external_trade_id, trade_id) AS event_key,
    coalesce(starts_with(external_trade_id, 'mark-'), false) AS derived,
    o.market_id, o.label AS outcome_label
FROM trades t LEFT JOIN prediction_outcomes o USING (instrument_id)
