-- uses: location_daily_sales, date_dimension
WITH locations AS (
    SELECT *, (SELECT max(calendar_date) FROM date_dimension) AS anchor_date FROM dim_locations
)
SELECT d.location_key, anchor_date, sum(s.net_sales)::DECIMAL(23,2) AS net_sales,
       count(DISTINCT week_start_date)::INT AS weeks,
       sum(s.net_sales) / count(DISTINCT week_start_date) AS rolling_4_week_avg
FROM locations d
LEFT JOIN location_daily_sales s
    ON s.location_key = d.location_key AND business_date >= anchor_date - 27
GROUP BY ALL
