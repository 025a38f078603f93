-- uses: matched_sales
SELECT feed, code, count(*) AS row_count, sum(net_sales)::DECIMAL(23,2) AS net_sales,
       min(export_date) AS first_export_date, max(export_date) AS last_export_date
FROM matched_sales
WHERE matches = 0
GROUP BY ALL
