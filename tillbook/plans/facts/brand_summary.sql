-- uses: placed_sales
SELECT row_number() OVER (ORDER BY brand NULLS LAST) AS row_no, brand, count(*) AS transactions,
       sum(net_sales)::DECIMAL(23,2) AS net_sales
FROM placed_sales
GROUP BY brand
