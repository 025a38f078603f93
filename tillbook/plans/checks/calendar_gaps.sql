WITH days AS (
    SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY)) AS day
    FROM report_dates
)
SELECT day::DATE AS calendar_date, count(r.calendar_date) AS row_count
FROM days LEFT JOIN report_dates r ON r.calendar_date = day
GROUP BY day
HAVING count(r.calendar_date) != 1
