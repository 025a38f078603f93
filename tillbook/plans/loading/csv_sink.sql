SELECT nullif(entry_id, '') AS entry_id, nullif(location_code, '') AS location_code, account_code,
       nullif(account_name, '') AS account_name, posting_date, amount
FROM r365_gl_entries
