-- uses: location_daily_sales, date_dimension
WITH weeks AS (
    SELECT max(calendar_date) AS anchor_date FROM date_dimension GROUP BY week_start_date
), cells AS (
    SELECT brand, region, unnest((SELECT list(anchor_date) FROM weeks)) AS anchor_date
    FROM (SELECT DISTINCT brand, region FROM dim_locations)
)
SELECT c.brand, c.region, date_trunc('week', anchor_date)::DATE AS week_start_date, anchor_date,
       (sum(s.net_sales) FILTER (business_date >= date_trunc('week', anchor_date)))::DECIMAL(23,2)
           AS net_sales,
       sum(s.net_sales) / count(DISTINCT s.week_start_date) AS rolling_4_week_avg
FROM cells c
LEFT JOIN location_daily_sales s
    ON s.brand IS NOT DISTINCT FROM c.brand AND s.region IS NOT DISTINCT FROM c.region
    AND business_date BETWEEN anchor_date - 27 AND anchor_date
GROUP BY c.brand, c.region, anchor_date
