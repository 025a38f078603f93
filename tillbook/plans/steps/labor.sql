-- uses: placed_costs
SELECT brand, week_start_date, sum(labor)::DECIMAL(23,2) AS labor
FROM placed_costs
GROUP BY ALL
