-- uses: placed_sales
SELECT brand, week_start_date, sum(net_sales)::DECIMAL(23,2) AS net_sales
FROM placed_sales
GROUP BY ALL
