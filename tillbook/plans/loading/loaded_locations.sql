-- uses: judged_export_lines
SELECT location_key, cell['location_name'] AS location_name, cell['brand'] AS brand,
       cell['region'] AS region, cell['toast_loc_id'] AS toast_loc_id
FROM judged_export_lines
WHERE table_name = 'dim_locations' AND reason IS NULL
