-- uses: repair_location_dimension, loaded_store_codes
WITH codes AS (
    SELECT d.location_key, d.qu_store_code AS old_code,
           if(n.location_key IS NULL, d.qu_store_code, n.qu_store_code) AS new_code
    FROM repair_location_dimension d
    LEFT JOIN loaded_store_codes n ON n.location_key = d.location_key
)
SELECT *, old_code IS DISTINCT FROM new_code AS changed,
       (SELECT coalesce(sum(gross_sales - promo_deductions), 0)::DECIMAL(23,2)
        FROM qu_transactions WHERE store_code = old_code) AS old_net_sales,
       (SELECT coalesce(sum(gross_sales - promo_deductions), 0)::DECIMAL(23,2)
        FROM qu_transactions WHERE store_code = new_code) AS new_net_sales
FROM codes
