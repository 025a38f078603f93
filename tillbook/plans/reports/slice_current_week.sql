-- uses: location_weekly_sales, filter_locations, filter_anchors
SELECT filter_id, current_week_start, sum(net_sales)::DECIMAL(23,2) AS net_sales
FROM filter_anchors
LEFT JOIN filter_locations l USING (filter_id)
LEFT JOIN location_weekly_sales s
    ON s.location_key = l.location_key AND week_start_date = current_week_start
GROUP BY ALL
