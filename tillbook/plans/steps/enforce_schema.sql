SELECT * FROM r365_gl_entries
WHERE (length(entry_id) > 20 OR length(location_code) > 20 OR length(account_name) > 100) IS NOT TRUE
