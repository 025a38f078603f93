-- uses: declared_columns, strict_file_load
SELECT table_name, count(file_name) AS files,
       coalesce(sum(data_lines - bad_lines), 0)::BIGINT AS loaded_rows,
       coalesce(sum(bad_lines), 0)::BIGINT AS rejected_rows
FROM (SELECT DISTINCT table_name FROM declared_columns)
LEFT JOIN strict_file_load USING (table_name)
GROUP BY table_name
