-- uses: repair_location_dimension, feed_sales, loaded_feed_rows
WITH stored AS (
    SELECT feed || '_transactions' AS table_name, code, business_date, net_sales FROM feed_sales
    UNION ALL
    SELECT 'r365_gl_entries', location_code, posting_date, NULL FROM r365_gl_entries
), staged AS (
    SELECT unnest(['before', 'after']) AS stage, * FROM stored
    UNION ALL
    SELECT 'after', table_name, code, business_date, net_sales FROM loaded_feed_rows
), weeks AS (
    SELECT stage, date_trunc('week', max(business_date))::DATE AS current_week_start
    FROM staged
    GROUP BY stage
), codes AS (
    SELECT stage, brand, unnest(['toast_transactions', 'qu_transactions']) AS table_name,
           unnest([toast_loc_id, qu_store_code]) AS code
    FROM (SELECT *, unnest(['before', 'after']) AS stage FROM repair_location_dimension)
)
SELECT stage, brand, count(s.code) AS transactions, current_week_start,
       (sum(net_sales) FILTER (business_date >= current_week_start))::DECIMAL(23,2)
           AS current_week_sales
FROM codes LEFT JOIN staged s USING (stage, table_name, code) LEFT JOIN weeks USING (stage)
GROUP BY stage, brand, current_week_start
