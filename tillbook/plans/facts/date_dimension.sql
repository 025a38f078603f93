-- uses: feed_sales
WITH dates AS (
    SELECT business_date FROM feed_sales UNION ALL SELECT posting_date FROM r365_gl_entries
), days AS (
    SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY)) AS day
    FROM dates
)
SELECT day::DATE AS calendar_date, date_trunc('week', day)::DATE AS week_start_date,
       (isodow(day) - 1)::INT AS weekday
FROM days
