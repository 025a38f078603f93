-- uses: placed_sales
SELECT feed, source_id, code, business_date, net_sales, location_key FROM placed_sales
