-- uses: judged_export_lines
SELECT table_name, file_name,
       coalesce(cell['location_id'], cell['store_code'], cell['location_code']) AS code,
       try_cast(coalesce(cell['transaction_date'], cell['order_date'], cell['posting_date'])
                AS DATE) AS business_date,
       try_cast(coalesce(cell['net_sales'], cell['gross_sales'], cell['amount']) AS DECIMAL(12,2))
           AS amount,
       amount - if(table_name = 'qu_transactions',
                   try_cast(cell['promo_deductions'] AS DECIMAL(12,2)), 0) AS net_sales
FROM judged_export_lines
WHERE table_name IN ('toast_transactions', 'qu_transactions', 'r365_gl_entries') AND reason IS NULL
