-- uses: placed_sales
SELECT feed, source_id, location_key, business_date AS transaction_date, net_sales, export_date
FROM placed_sales
