-- uses: judged_export_lines
SELECT location_key, min(cell['qu_store_code']) AS qu_store_code
FROM judged_export_lines
WHERE table_name = 'qu_location_crosswalk' AND reason IS NULL
  AND coalesce(length(cell['qu_store_code']), 0) <= 10
GROUP BY location_key
