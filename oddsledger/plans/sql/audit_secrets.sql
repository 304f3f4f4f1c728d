WITH cells AS (
    SELECT 'prediction_markets' AS table_name, *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM prediction_markets) ON COLUMNS(*))
    UNION ALL SELECT 'prediction_outcomes', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM prediction_outcomes) ON COLUMNS(*))
    UNION ALL SELECT 'provider_market_ids', * FROM (UNPIVOT provider_market_ids ON COLUMNS(*))
    UNION ALL SELECT 'provider_instrument_ids', *
    FROM (UNPIVOT provider_instrument_ids ON COLUMNS(*))
    UNION ALL SELECT 'price_bars', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM price_bars) ON COLUMNS(*))
    UNION ALL SELECT 'resolutions', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM resolutions) ON COLUMNS(*))
    UNION ALL SELECT 'trades', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM trades) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, pattern, count(*) AS matching_rows
FROM cells
JOIN (VALUES ('eyJ'), ('sk-'), ('service_role'), ('SUPABASE'), ('postgres://')) patterns(pattern)
    ON contains(value, pattern)
GROUP BY ALL
