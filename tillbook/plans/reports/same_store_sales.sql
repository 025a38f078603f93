-- uses: location_weekly_sales
SELECT w.brand, w.week_start_date, count(*) AS locations,
       sum(w.net_sales)::DECIMAL(23,2) AS net_sales,
       sum(p.net_sales)::DECIMAL(23,2) AS prior_year_sales,
       sum(w.net_sales - p.net_sales) / nullif(sum(p.net_sales), 0) AS growth_pct
FROM location_weekly_sales w
JOIN location_weekly_sales p
    ON p.location_key = w.location_key AND p.week_start_date = w.week_start_date - 364
GROUP BY ALL
