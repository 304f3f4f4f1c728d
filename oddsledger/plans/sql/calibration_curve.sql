SELECT (top - 10) || '-' || top || '%' AS bin, count(*) AS n_markets, avg(yes_won) AS yes_rate,
    avg(last_price) AS avg_price
FROM (SELECT *, ceil(last_price::DECIMAL(18, 10) * 10)::INT * 10 AS top FROM {{calibration_points}})
GROUP BY top
