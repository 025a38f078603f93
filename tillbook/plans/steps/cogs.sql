-- uses: placed_costs
SELECT brand, week_start_date, sum(cogs)::DECIMAL(23,2) AS cogs
FROM placed_costs
GROUP BY ALL
