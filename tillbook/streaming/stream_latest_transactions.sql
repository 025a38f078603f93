WITH counted AS (
    SELECT * FROM toast_transactions
    QUALIFY transaction_id IS NULL OR row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY export_date DESC, net_sales DESC NULLS LAST, transaction_date DESC NULLS LAST,
                 location_id DESC NULLS LAST) = 1
)
SELECT location_id, transaction_date, count(*) AS transactions,
       sum(net_sales)::DECIMAL(23,2) AS net_sales
FROM counted
GROUP BY ALL
