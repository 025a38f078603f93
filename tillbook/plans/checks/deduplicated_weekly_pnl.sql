-- uses: feed_sales, repair_location_dimension
WITH delivered AS (
    SELECT feed, source_id, export_date, net_sales AS amount, business_date, NULL AS account, code
    FROM feed_sales
    UNION ALL
    SELECT 'r365', entry_id, export_date, amount, posting_date, account_code, location_code
    FROM r365_gl_entries
), postings AS (
    SELECT *, if(feed != 'r365', amount, NULL) AS net_sales,
           if(account < 6000, -amount, NULL) AS cogs, if(account >= 6000, -amount, NULL) AS labor
    FROM delivered
    QUALIFY source_id IS NULL OR row_number() OVER (
        PARTITION BY feed, source_id
        ORDER BY export_date DESC, amount DESC NULLS LAST, business_date DESC NULLS LAST,
                 account DESC NULLS LAST, code DESC NULLS LAST) = 1
)
SELECT brand, location_key, location_name,
       date_trunc('week', business_date)::DATE AS week_start_date,
       sum(p.net_sales)::DECIMAL(23,2) AS net_sales,
       sum(p.cogs)::DECIMAL(23,2) AS cogs,
       sum(p.labor)::DECIMAL(23,2) AS labor,
       sum(coalesce(p.cogs, p.labor)) / nullif(sum(p.net_sales), 0) AS prime_cost_pct
FROM postings p
JOIN repair_location_dimension
    ON (feed != 'qu' AND code = toast_loc_id) OR (feed != 'toast' AND code = qu_store_code)
WHERE feed != 'r365' OR account BETWEEN 5000 AND 6999
GROUP BY ALL
