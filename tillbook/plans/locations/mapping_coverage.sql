-- uses: repair_location_dimension
SELECT count(*) AS brand_b_locations, count(*) FILTER (qu_store_code IS NOT NULL) AS mapped,
       count(*) FILTER (qu_store_code IS NULL) AS still_missing
FROM repair_location_dimension
WHERE brand = 'Brand B'
