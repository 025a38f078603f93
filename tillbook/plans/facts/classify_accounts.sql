SELECT date_trunc('month', posting_date)::DATE AS month_start, account_code,
       CASE WHEN account_code BETWEEN 5000 AND 5999 THEN 'COGS'
            WHEN account_code BETWEEN 6000 AND 6999 THEN 'Labor' END AS account_class,
       count(*) AS entries,
       sum(-amount)::DECIMAL(23,2) AS cost_amount,
       (sum(amount) FILTER (amount > 0))::DECIMAL(23,2) AS credit_amount
FROM r365_gl_entries
GROUP BY ALL
