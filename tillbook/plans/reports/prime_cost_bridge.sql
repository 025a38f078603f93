-- uses: placed_postings
WITH monthly AS (
    SELECT brand, location_key, month_start, sum(net_sales) AS sales,
           coalesce(sum(coalesce(cogs, labor)), 0) AS cost
    FROM placed_postings
    WHERE month_start IS NOT NULL
    GROUP BY ALL
), brands AS (
    SELECT m.brand, m.month_start, sum(m.cost) / nullif(sum(m.sales), 0) AS pct,
           coalesce(sum(m.cost - m.sales * (p.cost / p.sales)) FILTER (m.sales > 0), 0)
               / nullif(sum(m.sales), 0) AS rate_effect
    FROM monthly m
    LEFT JOIN monthly p
        ON p.location_key = m.location_key AND p.month_start = m.month_start - INTERVAL 1 MONTH
        AND p.sales > 0
    GROUP BY ALL
)
SELECT b.brand, b.month_start, p.pct AS prior_pct, b.rate_effect,
       b.pct - p.pct - b.rate_effect AS mix_effect, b.pct AS prime_cost_pct
FROM brands b
JOIN brands p
    ON p.brand IS NOT DISTINCT FROM b.brand AND p.month_start = b.month_start - INTERVAL 1 MONTH
WHERE b.pct IS NOT NULL AND p.pct IS NOT NULL
