-- uses: repair_location_dimension
SELECT *, (SELECT count(*) FROM repair_location_dimension
           WHERE location_code IN (toast_loc_id, qu_store_code)) AS matches
FROM r365_gl_entries
