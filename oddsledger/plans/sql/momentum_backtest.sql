SELECT market_id, title, category, n_days, cumulative_return, bnh_return, sharpe, n_long_days
FROM {{backtest_window_sweep}} JOIN prediction_markets USING (market_id)
WHERE sma_window = 14
