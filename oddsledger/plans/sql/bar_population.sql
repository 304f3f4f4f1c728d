SELECT unnest(['total_1d_bars', 'prediction_market_1d_bars', 'non_prediction_1d_bars']) AS label,
    unnest([child_rows, child_rows - missing_rows, missing_rows]) AS cnt
FROM {{audit_foreign_keys}}
WHERE relation = 'candle_outcome'
