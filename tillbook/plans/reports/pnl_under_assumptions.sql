-- uses: placed_sales, resolve_any_key
WITH scenarios(scenario, is_fiscal, is_gross, cogs_from, cogs_to, labor_to) AS (
    VALUES ('base', false, false, 5000, 5999, 6999), ('fiscal', true, false, 5000, 5999, 6999),
           ('toast_gross', false, true, 5000, 5999, 6999), ('accounts', false, false, 5100, 5299, 6199),
           ('combined', true, true, 5100, 5299, 6199)
), periods AS (
    SELECT (year_start + 7 * weeks)::DATE AS fiscal_start
    FROM (SELECT *, lead(year_start) OVER (ORDER BY year_start) AS next_start FROM fiscal_years),
         (SELECT unnest([0, 4, 8, 13, 17, 21, 26, 30, 34, 39, 43, 47]) AS weeks)
    WHERE fiscal_start < next_start OR next_start IS NULL
), postings AS (
    SELECT scenario, is_fiscal, location_key, business_date,
           if(is_gross AND feed = 'toast', net_sales - discount, net_sales) AS net_sales,
           NULL AS cogs, NULL AS labor
    FROM placed_sales, scenarios
    UNION ALL
    SELECT scenario, is_fiscal, location_key, business_date, NULL,
           if(account_code < 6000, -amount, NULL), if(account_code >= 6000, -amount, NULL)
    FROM resolve_any_key, scenarios
    WHERE account_code BETWEEN cogs_from AND cogs_to OR account_code BETWEEN 6000 AND labor_to
)
SELECT scenario, brand, location_key,
       if(is_fiscal, fiscal_start, date_trunc('week', business_date)::DATE) AS period_start,
       sum(p.net_sales)::DECIMAL(23,2) AS net_sales,
       sum(p.cogs)::DECIMAL(23,2) AS cogs,
       sum(p.labor)::DECIMAL(23,2) AS labor,
       sum(coalesce(p.cogs, p.labor)) / nullif(sum(p.net_sales), 0) AS prime_cost_pct
FROM postings p
JOIN dim_locations USING (location_key)
ASOF LEFT JOIN periods ON business_date >= fiscal_start
GROUP BY ALL
