-- uses: placed_postings
SELECT location_key, week_start_date,
       sum(p.net_sales)::DECIMAL(23,2) AS net_sales,
       sum(p.cogs)::DECIMAL(23,2) AS cogs,
       sum(p.labor)::DECIMAL(23,2) AS labor,
       max(export_date) AS last_export_date
FROM placed_postings p
GROUP BY ALL
