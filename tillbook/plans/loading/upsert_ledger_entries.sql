SELECT *, count(*) OVER (PARTITION BY entry_id) AS deliveries
FROM r365_gl_entries
WHERE entry_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entry_id
    ORDER BY export_date DESC, amount DESC NULLS LAST, posting_date DESC NULLS LAST,
             account_code DESC NULLS LAST, location_code DESC NULLS LAST,
             account_name DESC NULLS LAST) = 1
