-- uses: repair_location_dimension
SELECT 'r365' AS feed, entry_id AS source_id, location_code AS code, posting_date AS business_date,
       account_code, amount, location_key
FROM r365_gl_entries
JOIN repair_location_dimension ON location_code IN (toast_loc_id, qu_store_code)
