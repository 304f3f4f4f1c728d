SELECT b.*, o.market_id, o.label AS outcome_label
FROM {{source_daily_bars}} b JOIN prediction_outcomes o USING (instrument_id)
