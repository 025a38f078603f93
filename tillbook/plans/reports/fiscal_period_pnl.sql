-- uses: placed_postings, fiscal_calendar
WITH periods AS (
    SELECT location_key, fiscal_year, fiscal_period,
           sum(p.net_sales)::DECIMAL(23,2) AS net_sales,
           sum(p.cogs)::DECIMAL(23,2) AS cogs,
           sum(p.labor)::DECIMAL(23,2) AS labor,
           sum(coalesce(p.cogs, p.labor)) / nullif(sum(p.net_sales), 0) AS prime_cost_pct
    FROM placed_postings p JOIN fiscal_calendar ON calendar_date = business_date
    WHERE fiscal_year IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(net_sales) OVER year_so_far)::DECIMAL(23,2) AS ytd_net_sales
FROM periods
WINDOW year_so_far AS (PARTITION BY location_key, fiscal_year ORDER BY fiscal_period)
