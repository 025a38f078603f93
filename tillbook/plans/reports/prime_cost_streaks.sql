-- uses: weekly_pnl
WITH high AS (
    SELECT *, coalesce(cogs, 0) + coalesce(labor, 0) AS cost,
           week_start_date - 7 * (
               row_number() OVER (PARTITION BY location_key ORDER BY week_start_date))::INT
               AS streak
    FROM weekly_pnl
    WHERE week_start_date IS NOT NULL AND net_sales > 0
      AND coalesce(cogs, 0) + coalesce(labor, 0) > 0.64 * net_sales
)
SELECT location_key, min(week_start_date) AS first_week, max(week_start_date) AS last_week,
       count(*)::INT AS weeks, sum(h.net_sales)::DECIMAL(23,2) AS net_sales,
       sum(cost)::DECIMAL(23,2) AS prime_cost, sum(cost) / sum(h.net_sales) AS prime_cost_pct
FROM high h
GROUP BY location_key, streak
HAVING count(*) >= 3
