-- uses: placed_postings, filter_locations
WITH passing AS (
    SELECT filter_id, is_sale, net_sales, cogs, labor
    FROM report_filters
    JOIN filter_locations l USING (filter_id)
    JOIN placed_postings p ON p.location_key = l.location_key
    WHERE (date_from IS NULL OR business_date >= date_from)
      AND (date_to IS NULL OR business_date <= date_to)
)
SELECT filter_id, count(*) FILTER (is_sale) AS transactions,
       sum(p.net_sales)::DECIMAL(23,2) AS net_sales,
       sum(p.cogs)::DECIMAL(23,2) AS cogs,
       sum(p.labor)::DECIMAL(23,2) AS labor,
       sum(coalesce(p.cogs, p.labor)) / nullif(sum(p.net_sales), 0) AS prime_cost_pct
FROM report_filters LEFT JOIN passing p USING (filter_id)
GROUP BY filter_id
