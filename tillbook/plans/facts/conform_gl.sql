-- uses: placed_costs
SELECT location_key, business_date AS posting_date, cogs AS cogs_amount, labor AS labor_amount
FROM placed_costs
