-- uses: repair_location_dimension
WITH orders AS (
    SELECT 'before' AS stage, NULL AS brand, gross_sales - promo_deductions AS net
    FROM qu_transactions
    UNION ALL
    SELECT 'after', brand, gross_sales - promo_deductions
    FROM qu_transactions LEFT JOIN repair_location_dimension ON qu_store_code = store_code
)
SELECT stage, brand, count(*) AS transactions, sum(net)::DECIMAL(23,2) AS net_sales
FROM orders
GROUP BY ALL
