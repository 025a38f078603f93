-- uses: feed_sales
WITH lags AS (
    SELECT feed, (export_date - business_date)::INT AS lag_days, count(*) AS row_count
    FROM (
        SELECT feed, export_date, business_date FROM feed_sales
        UNION ALL
        SELECT 'r365', export_date, posting_date FROM r365_gl_entries
    )
    WHERE business_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(row_count) OVER (PARTITION BY feed ORDER BY lag_days)
              / sum(row_count) OVER (PARTITION BY feed) AS arrived_share
FROM lags
