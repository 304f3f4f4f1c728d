WITH price_bars AS (
    SELECT * REPLACE (row_number() OVER (ORDER BY received_at NULLS LAST,
        if(isfinite(open), open, NULL) NULLS LAST, if(isfinite(close), close, NULL) NULLS LAST)
        AS price_bar_id)
    FROM main.price_bars WHERE observed_at <= 1781195416
), resolutions AS (
    SELECT * FROM main.resolutions WHERE resolved_at <= 1781195416
)
SELECT 'folders' AS section, table_name || '/' || replace(period, '-', '/') AS item, row_count AS n,
    NULL::DOUBLE AS value
FROM {{published_month_counts}}
UNION ALL SELECT 'top_markets', market_id, rank, volume_m_usd FROM {{top_markets}}
UNION ALL SELECT 'calibration_curve', bin, n_markets, yes_rate FROM {{calibration_curve}}
UNION ALL SELECT 'outcomes_by_category', category, resolved_markets, yes_pct FROM {{outcomes_by_category}}
UNION ALL SELECT 'monthly_coverage', month, bar_count, unique_markets FROM {{monthly_coverage}}
UNION ALL SELECT 'momentum_backtest', market_id, n_days, cumulative_return FROM {{momentum_backtest}}
