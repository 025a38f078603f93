-- uses: location_daily_sales, date_dimension
SELECT location_key, calendar_date, count(DISTINCT s.week_start_date)::INT AS weeks,
       sum(net_sales) / count(DISTINCT s.week_start_date) AS rolling_4_week_avg
FROM location_daily_sales s
JOIN date_dimension ON business_date BETWEEN calendar_date - 27 AND calendar_date
GROUP BY ALL
