-- uses: placed_postings, date_dimension, fiscal_calendar
SELECT location_key, business_date, net_sales, cogs, labor, d.week_start_date, weekday, month_start,
       fiscal_year, fiscal_quarter, fiscal_period, fiscal_week
FROM placed_postings
LEFT JOIN date_dimension d ON d.calendar_date = business_date
LEFT JOIN fiscal_calendar f ON f.calendar_date = business_date
