-- uses: feed_sales, repair_location_dimension
SELECT *, if(feed = 'toast',
             (SELECT count(*) FROM repair_location_dimension WHERE toast_loc_id = code),
             (SELECT count(*) FROM repair_location_dimension WHERE qu_store_code = code)) AS matches
FROM feed_sales
