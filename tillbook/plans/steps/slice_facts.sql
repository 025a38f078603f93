-- uses: placed_postings
SELECT feed, source_id, location_key, business_date, net_sales, cogs, labor
FROM placed_postings
WHERE brand = 'Brand B' AND isodow(business_date) >= 6
