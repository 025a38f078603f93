-- uses: placed_postings, date_dimension
WITH postings AS (
    SELECT *, week_start_date = (SELECT max(week_start_date) FROM date_dimension) AS is_current,
           business_date >= (SELECT max(calendar_date) - 27 FROM date_dimension)
               AND net_sales IS NOT NULL AS is_recent
    FROM placed_postings
)
SELECT d.brand, d.region,
       sum(p.net_sales)::DECIMAL(23,2) AS net_sales,
       sum(p.cogs)::DECIMAL(23,2) AS cogs,
       sum(p.labor)::DECIMAL(23,2) AS labor,
       sum(coalesce(p.cogs, p.labor)) / nullif(sum(p.net_sales), 0) AS prime_cost_pct,
       (sum(p.net_sales) FILTER (is_current))::DECIMAL(23,2) AS current_week_sales,
       sum(p.net_sales) FILTER (is_recent) / count(DISTINCT week_start_date) FILTER (is_recent)
           AS rolling_4_week_avg
FROM dim_locations d LEFT JOIN postings p USING (location_key)
GROUP BY d.brand, d.region
