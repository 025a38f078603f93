-- uses: date_dimension
SELECT filter_id, max(calendar_date) AS anchor_date, max(week_start_date) AS current_week_start
FROM report_filters
LEFT JOIN date_dimension
    ON (date_from IS NULL OR calendar_date >= date_from)
    AND (date_to IS NULL OR calendar_date <= date_to)
GROUP BY filter_id
