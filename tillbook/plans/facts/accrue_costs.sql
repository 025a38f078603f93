-- uses: daily_source_sales
WITH rates AS (
    SELECT * FROM cost_rates
    WHERE account_code IS NOT NULL AND rate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_code, account_code ORDER BY rate DESC, account_name NULLS LAST) = 1
)
SELECT concat_ws(':', 'STD', business_date, account_code, location_code) AS entry_id,
       location_code, account_code, account_name, business_date AS posting_date,
       (-round(net_sales * rate, 2))::DECIMAL(23,2) AS amount
FROM daily_source_sales JOIN rates USING (location_code)
WHERE business_date IS NOT NULL AND net_sales IS NOT NULL
