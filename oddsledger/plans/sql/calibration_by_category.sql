SELECT coalesce(category, '(uncategorized)') AS category, count(*) AS n_points,
    avg(yes_won) AS yes_rate,
    avg(last_price) AS avg_price, avg((last_price - yes_won) ** 2) AS brier,
    avg(-ln(if(yes_won = 1, last_price, 1 - last_price))) AS log_loss,
    1 - brier / nullif(yes_rate * (1 - yes_rate), 0) AS skill
FROM {{calibration_points}} JOIN prediction_markets USING (market_id)
GROUP BY 1
