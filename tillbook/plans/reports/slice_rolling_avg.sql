-- uses: location_daily_sales, date_dimension, filter_locations, filter_anchors
WITH periods AS (
    SELECT filter_id, anchor_date, count(calendar_date)::INT AS period_days
    FROM filter_anchors
    LEFT JOIN date_dimension ON calendar_date BETWEEN anchor_date - 27 AND anchor_date
    GROUP BY ALL
)
SELECT filter_id, anchor_date, period_days, count(DISTINCT week_start_date)::INT AS weeks,
       sum(net_sales) / count(DISTINCT week_start_date) AS rolling_4_week_avg
FROM periods
LEFT JOIN filter_locations l USING (filter_id)
LEFT JOIN location_daily_sales s
    ON s.location_key = l.location_key AND business_date BETWEEN anchor_date - 27 AND anchor_date
GROUP BY ALL
