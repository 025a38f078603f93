-- uses: feed_sales
SELECT code AS location_code, business_date, count(*) AS transactions,
       sum(net_sales)::DECIMAL(23,2) AS net_sales
FROM feed_sales
GROUP BY code, business_date
