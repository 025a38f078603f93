-- uses: matched_sales, matched_entries
WITH strays AS (
    SELECT feed, code, business_date, net_sales AS amount FROM matched_sales WHERE matches = 0
    UNION ALL
    SELECT 'r365', location_code, posting_date, amount FROM matched_entries WHERE matches = 0
)
SELECT feed, code, count(*) AS row_count, sum(amount)::DECIMAL(23,2) AS amount,
       min(business_date) AS first_date, max(business_date) AS last_date
FROM strays
GROUP BY ALL
