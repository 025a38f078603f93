-- uses: location_weekly_sales
SELECT location_key, brand, count(*)::INT AS weeks, sum(w.net_sales)::DECIMAL(23,2) AS net_sales,
       sum(w.net_sales) / count(*) AS avg_weekly_sales
FROM location_weekly_sales w
GROUP BY ALL
