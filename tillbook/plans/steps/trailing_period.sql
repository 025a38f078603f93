-- uses: date_dimension
SELECT anchor_date, calendar_date, week_start_date
FROM (SELECT max(calendar_date) AS anchor_date FROM date_dimension GROUP BY week_start_date)
JOIN date_dimension ON calendar_date BETWEEN anchor_date - 27 AND anchor_date
