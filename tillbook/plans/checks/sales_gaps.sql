-- uses: placed_sales, placed_costs
WITH gaps AS (
    SELECT location_key, business_date + 1 AS gap_start,
           lead(business_date) OVER (PARTITION BY location_key ORDER BY business_date) - 1
               AS gap_end
    FROM (SELECT DISTINCT location_key, business_date FROM placed_sales)
    WHERE business_date IS NOT NULL
)
SELECT g.*, (gap_end - gap_start + 1)::INT AS gap_days,
       count(DISTINCT business_date)::INT AS cost_days
FROM gaps g
LEFT JOIN placed_costs c
    ON c.location_key = g.location_key AND business_date BETWEEN gap_start AND gap_end
WHERE gap_start <= gap_end
GROUP BY ALL
