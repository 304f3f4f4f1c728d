-- Every pair of qualifying monthly series, by brute force.
WITH changes AS {{yes_changes_per_day}},
months AS (
    SELECT instrument_id, market_id, category, last_day(day) AS month_end
    FROM changes GROUP BY ALL HAVING count(*) FILTER (change <> 0) >= 15
),
calendar AS (SELECT *, month_end - unnest(range(day(month_end)))::INT AS day FROM months),
series AS (
    SELECT c.*, coalesce(change, 0) AS change
    FROM calendar c LEFT JOIN changes USING (instrument_id, day)
    QUALIFY count(DISTINCT coalesce(change, 0)) OVER (PARTITION BY instrument_id, month_end) > 1
)
SELECT strftime(a.month_end, '%Y-%m') AS period, a.instrument_id AS instrument_a,
    b.instrument_id AS instrument_b,
    a.market_id AS market_a, b.market_id AS market_b, a.category = b.category AS same_category,
    corr(a.change, b.change) AS correlation
FROM series a JOIN series b USING (day)
GROUP BY ALL
