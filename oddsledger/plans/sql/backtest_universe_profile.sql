SELECT count(*) AS bar_count, count(DISTINCT market_id) AS market_count,
    min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM {{backtest_universe_bars}}
