-- uses: declared_columns, judged_export_lines
WITH files AS (
    SELECT DISTINCT file_name, split_part(file_name, '/', 1) AS table_name
    FROM export_lines
    WHERE contains(file_name, '/') AND table_name IN (SELECT table_name FROM declared_columns)
)
SELECT file_name, table_name, count(line_no) AS data_lines, count(reason) AS bad_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       arg_min(reason, line_no) FILTER (reason IS NOT NULL) AS first_reason,
       count(reason) = 0 AS accepted, if(count(reason) = 0, count(line_no), 0) AS loaded_rows
FROM files LEFT JOIN judged_export_lines USING (file_name, table_name)
GROUP BY file_name, table_name
