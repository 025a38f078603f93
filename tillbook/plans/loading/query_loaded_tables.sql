-- uses: judged_export_lines, loaded_locations, loaded_feed_rows
WITH stacked(table_name, code, is_first, amount, business_date) AS (
    SELECT 'dim_locations', toast_loc_id, true, NULL, NULL FROM dim_locations
    UNION ALL SELECT 'qu_location_crosswalk', qu_store_code, true, NULL, NULL FROM qu_location_crosswalk
    UNION ALL SELECT 'toast_transactions', location_id, true, net_sales, transaction_date
              FROM toast_transactions
    UNION ALL SELECT 'qu_transactions', store_code, true, gross_sales, order_date FROM qu_transactions
    UNION ALL SELECT 'r365_gl_entries', location_code, true, amount, posting_date FROM r365_gl_entries
    UNION ALL SELECT 'dim_locations', toast_loc_id, false, NULL, NULL
              FROM loaded_locations ANTI JOIN dim_locations USING (location_key)
    UNION ALL SELECT table_name, cell['qu_store_code'], false, NULL, NULL FROM judged_export_lines
              WHERE table_name = 'qu_location_crosswalk' AND reason IS NULL
    UNION ALL SELECT table_name, code, false, amount, business_date FROM loaded_feed_rows
)
SELECT table_name, code, count(*) FILTER (is_first) AS rows_before, count(*) AS rows_after,
       sum(amount)::DECIMAL(23,2) AS amount_total, max(business_date) AS last_date
FROM stacked
GROUP BY ALL
