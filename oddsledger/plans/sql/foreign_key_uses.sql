WITH uses AS (
    SELECT 'candle_outcome' AS relation, price_bar_id AS row_id, instrument_id AS key
    FROM price_bars WHERE bar_period = '1 day'
    UNION ALL SELECT 'trade_outcome', trade_id, instrument_id FROM trades
    UNION ALL SELECT 'winner_outcome', resolution_id, winning_outcome_instrument_id FROM resolutions
    UNION ALL SELECT 'outcome_market', instrument_id, market_id FROM prediction_outcomes
    UNION ALL SELECT 'resolution_market', resolution_id, market_id FROM resolutions
)
SELECT *, key IS NOT NULL AND if(
    ends_with(relation, 'market'),
    key NOT IN (SELECT market_id FROM prediction_markets),
    key NOT IN (SELECT instrument_id FROM prediction_outcomes)
) AS missing
FROM uses
