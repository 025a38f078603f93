-- uses: placed_postings
SELECT location_key, week_start_date,
       count(*) FILTER (is_late) AS late_rows,
       max(export_date) FILTER (is_late) AS last_export_date,
       (sum(net_sales) FILTER (NOT is_late))::DECIMAL(23,2) AS first_net_sales,
       sum(net_sales)::DECIMAL(23,2) AS final_net_sales,
       (sum(coalesce(cogs, labor)) FILTER (NOT is_late))::DECIMAL(23,2) AS first_cost,
       sum(coalesce(cogs, labor))::DECIMAL(23,2) AS final_cost
FROM (SELECT *, export_date - week_start_date > 7 AS is_late FROM placed_postings)
GROUP BY location_key, week_start_date
HAVING bool_or(is_late)
