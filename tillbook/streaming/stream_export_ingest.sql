-- uses: loaded_feed_rows
SELECT table_name, business_date, count(DISTINCT file_name) AS files, count(*) AS loaded_rows,
       sum(amount)::DECIMAL(23,2) AS amount_total
FROM loaded_feed_rows
GROUP BY ALL
