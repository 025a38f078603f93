WITH keyed AS (
    SELECT 'dim_locations' AS table_name, 'location_key' AS column_name,
           location_key::VARCHAR AS key_value, dense_rank() OVER (ORDER BY t) AS version
    FROM dim_locations t
    UNION ALL
    SELECT 'dim_locations', 'toast_loc_id', toast_loc_id, dense_rank() OVER (ORDER BY t)
    FROM dim_locations t WHERE toast_loc_id IS NOT NULL
    UNION ALL
    SELECT 'qu_location_crosswalk', 'location_key', location_key, dense_rank() OVER (ORDER BY t)
    FROM qu_location_crosswalk t
    UNION ALL
    SELECT 'qu_location_crosswalk', 'qu_store_code', qu_store_code, dense_rank() OVER (ORDER BY t)
    FROM qu_location_crosswalk t
    UNION ALL
    SELECT 'toast_transactions', 'transaction_id', transaction_id, dense_rank() OVER (ORDER BY t)
    FROM (SELECT * EXCLUDE (export_date) FROM toast_transactions) t
    UNION ALL
    SELECT 'qu_transactions', 'order_id', order_id, dense_rank() OVER (ORDER BY t)
    FROM (SELECT * EXCLUDE (export_date) FROM qu_transactions) t
    UNION ALL
    SELECT 'r365_gl_entries', 'entry_id', entry_id, dense_rank() OVER (ORDER BY t)
    FROM (SELECT * EXCLUDE (export_date) FROM r365_gl_entries) t
)
SELECT table_name, column_name, key_value, count(*) AS row_count,
       count(DISTINCT version) AS distinct_rows
FROM keyed
GROUP BY table_name, column_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
