-- uses: placed_sales
SELECT location_key, month_start, count(*) AS transactions,
       sum(s.net_sales)::DECIMAL(23,2) AS net_sales,
       sum(s.net_sales) / count(*) AS avg_check,
       coalesce(sum(s.guests) FILTER (s.guests > 0), 0)::BIGINT AS guests,
       sum(s.net_sales) FILTER (s.guests > 0) / sum(s.guests) FILTER (s.guests > 0)
           AS sales_per_guest,
       sum(discount) / nullif(sum(s.net_sales + discount), 0) AS discount_rate
FROM placed_sales s
WHERE s.net_sales IS NOT NULL
GROUP BY location_key, month_start
