-- uses: placed_postings
SELECT CASE grouping(brand, location_key) WHEN 0 THEN 'location' WHEN 1 THEN 'brand'
           ELSE 'total' END AS level,
       brand, location_key,
       sum(p.net_sales)::DECIMAL(23,2) AS net_sales,
       sum(p.cogs)::DECIMAL(23,2) AS cogs,
       sum(p.labor)::DECIMAL(23,2) AS labor,
       sum(coalesce(p.cogs, p.labor)) / nullif(sum(p.net_sales), 0) AS prime_cost_pct
FROM placed_postings p
GROUP BY ROLLUP (brand, location_key)
