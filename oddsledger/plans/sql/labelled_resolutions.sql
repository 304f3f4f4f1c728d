SELECT r.*, o.label AS winning_outcome_label,
    strftime(make_timestamp(resolved_at * 1000000), '%Y-%m') AS period
FROM resolutions r LEFT JOIN prediction_outcomes o
    ON o.instrument_id = r.winning_outcome_instrument_id
