-- uses: feed_sales, location_daily_sales
WITH sales AS (
    SELECT *, (SELECT max(business_date) FROM feed_sales) AS anchor_date FROM location_daily_sales
)
SELECT location_key, anchor_date,
       (sum(net_sales) FILTER (week_start_date = date_trunc('week', anchor_date)))::DECIMAL(23,2)
           AS current_week_sales,
       sum(net_sales) / count(DISTINCT week_start_date) AS rolling_4_week_avg
FROM sales
WHERE business_date >= anchor_date - 27
GROUP BY location_key, anchor_date
