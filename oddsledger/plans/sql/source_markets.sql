SELECT *, coalesce(strftime(created, '%Y-%m'), '1970-01') AS period
FROM (
    SELECT * REPLACE (if(isfinite(total_volume_usd), total_volume_usd, NULL) AS total_volume_usd),
        if(regexp_matches(created_at, ':.*(Z|[+-][0-9:]+)$'),
           make_timestamp(epoch_us(try_cast(created_at AS TIMESTAMPTZ))),
           try_cast(created_at AS TIMESTAMP)) AS created
    FROM prediction_markets
)
