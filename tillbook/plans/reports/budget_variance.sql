-- uses: fiscal_period_pnl
WITH budgets AS (
    SELECT * FROM location_budgets
    WHERE location_key IN (SELECT location_key FROM dim_locations)
      AND fiscal_year IN (SELECT fiscal_year FROM fiscal_years)
      AND fiscal_period BETWEEN 1 AND 12
    QUALIFY budget_id = max(budget_id) OVER (PARTITION BY location_key, fiscal_year, fiscal_period)
)
SELECT location_key, fiscal_year, fiscal_period, net_sales,
       b.budget_net_sales::DECIMAL(23,2) AS budget_net_sales,
       (net_sales - b.budget_net_sales)::DECIMAL(23,2) AS sales_variance,
       sales_variance / nullif(b.budget_net_sales, 0) AS sales_variance_pct,
       coalesce(cogs + labor, cogs, labor)::DECIMAL(23,2) AS prime_cost,
       coalesce(budget_cogs + budget_labor, budget_cogs, budget_labor)::DECIMAL(23,2)
           AS budget_prime_cost,
       (prime_cost - budget_prime_cost)::DECIMAL(23,2) AS prime_cost_variance,
       prime_cost_pct,
       budget_prime_cost / nullif(b.budget_net_sales, 0) AS budget_prime_cost_pct
FROM fiscal_period_pnl FULL JOIN budgets b USING (location_key, fiscal_year, fiscal_period)
