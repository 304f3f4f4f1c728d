SELECT DISTINCT *, try_cast(trim(last_price, ' ') AS DOUBLE) AS price
FROM price_polls
WHERE regexp_full_match(last_price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND price BETWEEN 0 AND 1
