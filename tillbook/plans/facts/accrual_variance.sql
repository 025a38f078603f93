-- uses: accrue_costs
WITH standard AS (
    SELECT location_code, date_trunc('month', posting_date)::DATE AS month_start, account_code,
           sum(-amount)::DECIMAL(23,2) AS standard_cost
    FROM accrue_costs
    GROUP BY ALL
), compared AS (
    SELECT s.*, count(e.account_code) AS booked_entries,
           coalesce(sum(-e.amount), 0)::DECIMAL(23,2) AS booked_cost
    FROM standard s
    LEFT JOIN r365_gl_entries e
        ON e.location_code = s.location_code AND e.account_code = s.account_code
        AND date_trunc('month', e.posting_date) = s.month_start
    GROUP BY ALL
)
SELECT *, (booked_cost - standard_cost)::DECIMAL(23,2) AS variance,
       (booked_cost - standard_cost) / nullif(standard_cost, 0) AS variance_pct
FROM compared
