SELECT count(*) AS month_count, coalesce(sum(bar_count), 0)::BIGINT AS total_bars,
    first(month ORDER BY bar_count DESC, month) AS peak_month, max(bar_count) AS peak_bars
FROM {{monthly_coverage}}
