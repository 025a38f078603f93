-- uses: feed_sales
SELECT feed, source_id, code, business_date,
       date_trunc('week', business_date)::DATE AS week_start_date, amount
FROM (
    SELECT feed, source_id, code, business_date, net_sales AS amount FROM feed_sales
    UNION ALL
    SELECT 'r365', entry_id, location_code, posting_date, amount FROM r365_gl_entries
)
