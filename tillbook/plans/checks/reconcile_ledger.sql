-- uses: matched_entries
WITH entries AS (
    SELECT *, if(account_code BETWEEN 5000 AND 6999, matches, 0) AS copies FROM matched_entries
)
SELECT date_trunc('month', posting_date)::DATE AS month_start,
       CASE WHEN account_code IS NULL THEN 'no_account'
            WHEN account_code NOT BETWEEN 5000 AND 6999 THEN 'other_account'
            WHEN matches = 0 THEN 'unmatched'
            WHEN matches > 1 THEN 'shared'
            ELSE 'matched' END AS status,
       count(*) AS entries,
       coalesce(sum(amount), 0)::DECIMAL(23,2) AS ledger_amount,
       sum(copies)::BIGINT AS fact_rows,
       coalesce(sum(-amount * copies), 0)::DECIMAL(23,2) AS fact_cost
FROM entries
GROUP BY ALL
