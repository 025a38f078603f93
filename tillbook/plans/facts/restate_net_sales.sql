-- uses: placed_sales
WITH weekly AS (
    SELECT brand, week_start_date, count(*) AS transactions,
           sum(net_sales)::DECIMAL(23,2) AS net_sales,
           sum(if(feed = 'toast', net_sales - discount, net_sales))::DECIMAL(23,2)
               AS restated_net_sales
    FROM placed_sales
    GROUP BY brand, week_start_date
)
SELECT *, (restated_net_sales - net_sales)::DECIMAL(23,2) AS difference FROM weekly
