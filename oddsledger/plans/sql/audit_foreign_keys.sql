SELECT relation, count(row_id) AS child_rows, count(row_id) - count(key) AS null_rows,
    count(*) FILTER (missing) AS missing_rows, count(DISTINCT key) FILTER (missing) AS missing_keys
FROM (VALUES ('candle_outcome'), ('trade_outcome'), ('winner_outcome'), ('outcome_market'),
    ('resolution_market')) names(relation)
LEFT JOIN {{foreign_key_uses}} USING (relation)
GROUP BY relation
