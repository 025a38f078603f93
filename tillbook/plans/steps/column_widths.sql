-- uses: declared_columns
WITH stacked AS (
    SELECT 'dim_locations' AS table_name, COLUMNS(*)::VARCHAR FROM dim_locations
    UNION ALL BY NAME
    SELECT 'qu_location_crosswalk' AS table_name, COLUMNS(*)::VARCHAR FROM qu_location_crosswalk
    UNION ALL BY NAME
    SELECT 'toast_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM toast_transactions
    UNION ALL BY NAME
    SELECT 'qu_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM qu_transactions
    UNION ALL BY NAME
    SELECT 'r365_gl_entries' AS table_name, COLUMNS(*)::VARCHAR FROM r365_gl_entries
), cells AS (
    UNPIVOT stacked ON COLUMNS(* EXCLUDE (table_name))
)
SELECT table_name, name AS column_name, width, max(length(value))::INT AS longest,
       count(*) FILTER (length(value) > width) AS overlong_rows
FROM declared_columns LEFT JOIN cells USING (table_name, name)
WHERE width IS NOT NULL
GROUP BY ALL
