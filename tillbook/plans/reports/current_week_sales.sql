-- uses: placed_sales, date_dimension
WITH locations AS (
    SELECT *, (SELECT max(week_start_date) FROM date_dimension) AS current_week_start
    FROM dim_locations
)
SELECT d.location_key, d.brand, current_week_start, count(s.feed) AS transactions,
       sum(net_sales)::DECIMAL(23,2) AS net_sales
FROM locations d
LEFT JOIN placed_sales s ON s.location_key = d.location_key AND week_start_date = current_week_start
GROUP BY ALL
