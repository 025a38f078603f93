-- uses: placed_postings, date_dimension
SELECT feed, source_id, location_key, business_date, net_sales, cogs, labor
FROM placed_postings
WHERE brand = 'Brand B'
  AND week_start_date = (SELECT max(week_start_date) FROM date_dimension WHERE weekday >= 5)
