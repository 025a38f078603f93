-- uses: placed_sales
SELECT location_key, location_name, brand, region, business_date AS transaction_date,
       week_start_date, (isodow(business_date) - 1)::INT AS weekday, net_sales
FROM placed_sales
