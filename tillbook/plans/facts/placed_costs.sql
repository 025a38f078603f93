-- uses: repair_location_dimension
SELECT 'r365' AS feed, entry_id AS source_id, location_key, location_name, brand, region,
       export_date, posting_date AS business_date,
       date_trunc('week', posting_date)::DATE AS week_start_date,
       date_trunc('month', posting_date)::DATE AS month_start,
       CASE WHEN account_code < 6000 THEN -amount END AS cogs,
       CASE WHEN account_code >= 6000 THEN -amount END AS labor
FROM r365_gl_entries
JOIN (
    SELECT *, toast_loc_id AS location_code FROM repair_location_dimension
    UNION
    SELECT *, qu_store_code FROM repair_location_dimension
) USING (location_code)
WHERE account_code BETWEEN 5000 AND 6999
