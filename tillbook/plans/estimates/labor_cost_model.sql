-- uses: weekly_pnl
SELECT location_key, count(*)::INT AS weeks, regr_intercept(labor, net_sales) AS fixed_labor,
       regr_slope(labor, net_sales) AS labor_per_dollar,
       if(count(DISTINCT labor) > 1, regr_r2(labor, net_sales), NULL) AS r_squared
FROM weekly_pnl
WHERE week_start_date IS NOT NULL AND net_sales IS NOT NULL AND labor IS NOT NULL
GROUP BY location_key
HAVING count(*) >= 3 AND count(DISTINCT net_sales) > 1
