SELECT period, instrument_id, count(*) AS approx_rows,
    (sum(count(*)) OVER (PARTITION BY period))::BIGINT AS month_rows
FROM {{source_trades}}
GROUP BY period, instrument_id
QUALIFY approx_rows * 200 >= month_rows
