-- uses: weekly_pnl
SELECT brand, location_key, week_start_date AS period_start, net_sales, cogs, labor, prime_cost_pct
FROM weekly_pnl
