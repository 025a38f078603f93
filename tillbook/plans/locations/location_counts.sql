-- uses: repair_location_dimension
SELECT brand, count(*) AS locations, count(toast_loc_id) AS with_toast_code,
       count(qu_store_code) AS with_qu_code,
       count(*) FILTER (toast_loc_id IS NULL AND qu_store_code IS NULL) AS without_code
FROM repair_location_dimension
GROUP BY brand
