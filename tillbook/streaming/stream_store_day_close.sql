-- uses: placed_postings
SELECT location_key, business_date,
       greatest(min(export_date) FILTER (p.net_sales IS NOT NULL),
                min(export_date) FILTER (p.cogs IS NOT NULL),
                min(export_date) FILTER (p.labor IS NOT NULL)) AS ready_date,
       sum(p.net_sales)::DECIMAL(23,2) AS net_sales,
       sum(p.cogs)::DECIMAL(23,2) AS cogs,
       sum(p.labor)::DECIMAL(23,2) AS labor,
       sum(coalesce(p.cogs, p.labor)) / nullif(sum(p.net_sales), 0) AS prime_cost_pct
FROM placed_postings p
WHERE business_date IS NOT NULL
GROUP BY location_key, business_date
HAVING count(p.net_sales) > 0 AND count(p.cogs) > 0 AND count(p.labor) > 0
