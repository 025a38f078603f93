-- uses: placed_postings, date_dimension
WITH months AS (
    SELECT date_trunc('month', calendar_date)::DATE AS month, max(calendar_date) AS anchor_date
    FROM date_dimension GROUP BY ALL
), cells AS (
    SELECT d.location_key, month, anchor_date, p.net_sales, p.cogs, p.labor, week_start_date,
           month_start = month AS in_month,
           week_start_date = date_trunc('week', anchor_date) AS is_current,
           business_date BETWEEN anchor_date - 27 AND anchor_date AND net_sales IS NOT NULL AS is_recent
    FROM dim_locations d CROSS JOIN months LEFT JOIN placed_postings p USING (location_key)
)
SELECT location_key, month AS month_start, anchor_date,
       (sum(c.net_sales) FILTER (in_month))::DECIMAL(23,2) AS net_sales,
       (sum(c.cogs) FILTER (in_month))::DECIMAL(23,2) AS cogs,
       (sum(c.labor) FILTER (in_month))::DECIMAL(23,2) AS labor,
       sum(coalesce(c.cogs, c.labor)) FILTER (in_month) / nullif(sum(c.net_sales) FILTER (in_month), 0)
           AS prime_cost_pct,
       (sum(c.net_sales) FILTER (is_current))::DECIMAL(23,2) AS current_week_sales,
       sum(c.net_sales) FILTER (is_recent) / count(DISTINCT week_start_date) FILTER (is_recent)
           AS rolling_4_week_avg
FROM cells c
GROUP BY ALL
