-- uses: matched_sales, placed_sales
WITH stacked AS (
    SELECT feed, business_date, net_sales, matches, false AS is_fact FROM matched_sales
    UNION ALL
    SELECT feed, business_date, net_sales, NULL, true FROM placed_sales
)
SELECT feed, business_date,
       count(*) FILTER (NOT is_fact) AS source_rows,
       count(*) FILTER (matches = 0) AS orphan_rows,
       coalesce(sum(matches - 1) FILTER (matches > 1), 0)::BIGINT AS extra_rows,
       count(*) FILTER (is_fact) AS conformed_rows,
       coalesce(sum(net_sales) FILTER (NOT is_fact), 0)::DECIMAL(23,2) AS source_net,
       coalesce(sum(net_sales) FILTER (matches = 0), 0)::DECIMAL(23,2) AS orphan_net,
       coalesce(sum(net_sales * (matches - 1)) FILTER (matches > 1), 0)::DECIMAL(23,2) AS extra_net,
       coalesce(sum(net_sales) FILTER (is_fact), 0)::DECIMAL(23,2) AS conformed_net
FROM stacked
GROUP BY ALL
