-- uses: feed_sales, repair_location_dimension
WITH placed AS (
    SELECT * FROM feed_sales JOIN repair_location_dimension ON code = toast_loc_id
    WHERE feed = 'toast'
    UNION ALL
    SELECT * FROM feed_sales JOIN repair_location_dimension ON code = qu_store_code
    WHERE feed = 'qu'
)
SELECT *, date_trunc('week', business_date)::DATE AS week_start_date,
       date_trunc('month', business_date)::DATE AS month_start
FROM placed
