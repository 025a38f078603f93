WITH figures AS (
    SELECT 'toast_transactions' AS table_name, * FROM (UNPIVOT (
        SELECT row(count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                   min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR)
        FROM toast_transactions) ON COLUMNS(*))
    UNION ALL
    SELECT 'qu_transactions' AS table_name, * FROM (UNPIVOT (
        SELECT row(count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                   min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR)
        FROM qu_transactions) ON COLUMNS(*))
    UNION ALL
    SELECT 'r365_gl_entries' AS table_name, * FROM (UNPIVOT (
        SELECT row(count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*)),
                   min(COLUMNS(*))::VARCHAR, max(COLUMNS(*))::VARCHAR)
        FROM r365_gl_entries) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
       value[3] AS distinct_count, value[4] AS min_value, value[5] AS max_value
FROM figures
