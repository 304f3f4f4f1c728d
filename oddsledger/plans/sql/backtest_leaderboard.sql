SELECT (row_number() OVER (ORDER BY cumulative_return DESC, market_id))::INT AS rank,
    * EXCLUDE (n_long_days)
FROM {{momentum_backtest}}
QUALIFY rank <= 10
