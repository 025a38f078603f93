-- uses: placed_sales
SELECT location_key, brand, region, business_date, week_start_date,
       sum(net_sales)::DECIMAL(23,2) AS net_sales
FROM placed_sales
WHERE business_date IS NOT NULL AND net_sales IS NOT NULL
GROUP BY ALL
