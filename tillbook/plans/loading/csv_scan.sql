-- uses: judged_export_lines
SELECT file_name, line_no, cell['entry_id'] AS entry_id, cell['location_code'] AS location_code,
       cell['account_code']::INT AS account_code, cell['account_name'] AS account_name,
       cell['posting_date']::DATE AS posting_date, cell['amount']::DECIMAL(12,2) AS amount
FROM judged_export_lines
WHERE table_name = 'r365_gl_entries' AND reason IS NULL
