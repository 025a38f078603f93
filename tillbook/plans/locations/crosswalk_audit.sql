-- uses: repair_location_dimension
WITH judged AS (
    SELECT c.location_key, c.qu_store_code, c.location_name != d.location_name AS is_retyped,
           CASE WHEN d.location_key IS NULL THEN 'unknown_location'
                WHEN c.qu_store_code IS NULL THEN 'no_code'
                WHEN length(c.qu_store_code) > 10 THEN 'too_long'
                WHEN c.qu_store_code != d.qu_store_code THEN 'overruled'
                WHEN (SELECT count(*) FROM repair_location_dimension o
                      WHERE o.qu_store_code = c.qu_store_code) > 1 THEN 'shared'
                ELSE 'applied' END AS status,
           (SELECT count(*) FROM qu_transactions WHERE store_code = c.qu_store_code) AS order_rows
    FROM qu_location_crosswalk c
    LEFT JOIN repair_location_dimension d ON d.location_key = c.location_key
)
SELECT location_key, qu_store_code, count(*) AS copies, status,
       coalesce(bool_or(is_retyped), false) AS name_differs, order_rows
FROM judged
GROUP BY ALL
