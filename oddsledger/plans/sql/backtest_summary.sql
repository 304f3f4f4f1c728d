SELECT count(*) AS market_count, avg(sharpe) AS mean_sharpe, avg(cumulative_return) AS mean_return,
    stddev_samp(cumulative_return) AS std_return, min(cumulative_return) AS min_return,
    quantile_cont(cumulative_return, 0.25) AS p25_return,
    quantile_cont(cumulative_return, 0.5) AS median_return,
    quantile_cont(cumulative_return, 0.75) AS p75_return, max(cumulative_return) AS max_return,
    avg(coalesce(cumulative_return > bnh_return, false)::INT) AS beat_rate
FROM {{momentum_backtest}}
