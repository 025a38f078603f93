-- uses: feed_sales
WITH takings AS (
    SELECT code, business_date, net_sales AS sold, NULL AS booked FROM feed_sales
    UNION ALL
    SELECT location_code, posting_date, NULL, amount
    FROM r365_gl_entries WHERE account_code BETWEEN 4000 AND 4999
), weekly AS (
    SELECT code AS location_code, date_trunc('week', business_date)::DATE AS week_start_date,
           coalesce(sum(sold), 0)::DECIMAL(23,2) AS pos_net_sales,
           coalesce(sum(booked), 0)::DECIMAL(23,2) AS ledger_revenue
    FROM takings
    WHERE code IS NOT NULL AND business_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, (pos_net_sales - ledger_revenue)::DECIMAL(23,2) AS difference
FROM weekly
WHERE pos_net_sales != ledger_revenue
