-- uses: placed_postings
WITH days AS (
    SELECT location_key, business_date,
           sum(p.net_sales)::DECIMAL(23,2) AS net_sales,
           sum(p.cogs)::DECIMAL(23,2) AS cogs,
           sum(p.labor)::DECIMAL(23,2) AS labor
    FROM placed_postings p
    WHERE business_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, concat_ws(',', if(net_sales IS NULL, 'sales', NULL), if(cogs IS NULL, 'cogs', NULL),
                    if(labor IS NULL, 'labor', NULL)) AS missing
FROM days
WHERE net_sales IS NULL OR cogs IS NULL OR labor IS NULL
