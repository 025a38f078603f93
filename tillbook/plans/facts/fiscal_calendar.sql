-- uses: date_dimension
WITH weeks AS (
    SELECT calendar_date, fiscal_year, (calendar_date - year_start) // 7 AS weeks_before
    FROM date_dimension ASOF LEFT JOIN fiscal_years ON calendar_date >= year_start
), capped AS (
    SELECT *, if(weeks_before > 51, 51, weeks_before) AS w FROM weeks
)
SELECT calendar_date, fiscal_year, (w // 13 + 1)::INT AS fiscal_quarter,
       (w // 13 * 3 + least(w % 13 // 4, 2) + 1)::INT AS fiscal_period,
       (weeks_before + 1)::INT AS fiscal_week
FROM capped
