SELECT 'toast' AS feed, transaction_id AS source_id, location_id AS code,
       transaction_date AS business_date, net_sales::DECIMAL(13,2) AS net_sales,
       discount_amount AS discount, covers AS guests, export_date
FROM toast_transactions
UNION ALL
SELECT 'qu', order_id, store_code, order_date, (gross_sales - promo_deductions)::DECIMAL(13,2),
       promo_deductions, guest_count, export_date
FROM qu_transactions
