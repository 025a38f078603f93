-- uses: loaded_locations, loaded_store_codes, loaded_feed_rows
WITH codes AS (
    SELECT location_key, brand, unnest(['toast_transactions', 'qu_transactions']) AS table_name,
           unnest([toast_loc_id, qu_store_code]) AS code
    FROM loaded_locations LEFT JOIN loaded_store_codes USING (location_key)
)
SELECT brand, count(DISTINCT location_key) AS locations, count(*) AS transactions,
       sum(net_sales)::DECIMAL(23,2) AS net_sales, max(business_date) AS last_date
FROM loaded_feed_rows JOIN codes USING (table_name, code)
GROUP BY brand
