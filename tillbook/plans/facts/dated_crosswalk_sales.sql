-- uses: feed_sales
SELECT s.feed, source_id, store_code, location_key, business_date AS transaction_date, net_sales
FROM (SELECT *, row_number() OVER () AS sale FROM feed_sales) s
JOIN dated_location_crosswalk c ON c.feed = s.feed AND store_code = code
WHERE location_key IN (SELECT location_key FROM dim_locations)
  AND (valid_from IS NULL OR valid_from <= business_date)
  AND (valid_to IS NULL OR valid_to >= business_date)
QUALIFY row_number() OVER (PARTITION BY sale ORDER BY valid_from DESC NULLS LAST, location_key) = 1
