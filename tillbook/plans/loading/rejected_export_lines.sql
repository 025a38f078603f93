-- uses: judged_export_lines
SELECT file_name, line_no, table_name, reason, line_text
FROM judged_export_lines
WHERE reason IS NOT NULL
