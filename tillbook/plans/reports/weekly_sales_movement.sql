-- uses: location_weekly_sales
SELECT w.*, p.net_sales AS prior_week_sales,
       (w.net_sales - p.net_sales) / nullif(p.net_sales, 0) AS change_pct,
       w.net_sales / nullif(sum(w.net_sales) OVER (PARTITION BY w.brand, w.week_start_date), 0)
           AS brand_share
FROM location_weekly_sales w
LEFT JOIN location_weekly_sales p
    ON p.location_key = w.location_key AND p.week_start_date = w.week_start_date - 7
