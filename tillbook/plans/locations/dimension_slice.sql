-- uses: repair_location_dimension
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY location_key) AS row_no, * EXCLUDE (region)
    FROM repair_location_dimension
    WHERE brand = 'Brand B'
)
SELECT 'before' AS stage, * REPLACE (NULL::VARCHAR AS qu_store_code) FROM numbered
UNION ALL
SELECT 'after', * FROM numbered
