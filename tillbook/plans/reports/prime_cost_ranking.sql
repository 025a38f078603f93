-- uses: weekly_pnl
WITH weeks AS (
    SELECT *, (net_sales * 100)::HUGEINT AS sales_cents,
           ((coalesce(cogs, 0) + coalesce(labor, 0)) * 100)::HUGEINT AS cost_cents
    FROM weekly_pnl
    WHERE week_start_date IS NOT NULL AND net_sales > 0 AND prime_cost_pct IS NOT NULL
)
SELECT brand, week_start_date, (row_number() OVER worst_first)::INT AS cost_rank,
       location_key, net_sales, prime_cost_pct
FROM weeks
WINDOW worst_first AS (
    PARTITION BY brand, week_start_date
    ORDER BY cost_cents * 1_000_000_000_000_000_000_000_000 // sales_cents DESC, location_key)
QUALIFY cost_rank <= 5
