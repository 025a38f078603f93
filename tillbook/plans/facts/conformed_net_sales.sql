-- uses: placed_sales
SELECT location_key, business_date AS transaction_date, net_sales FROM placed_sales
