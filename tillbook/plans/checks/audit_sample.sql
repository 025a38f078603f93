-- uses: feed_sales
WITH running AS (
    SELECT feed, (sum(net_sales) OVER so_far)::DECIMAL(23,2) AS running_total,
           source_id, code, business_date, net_sales
    FROM feed_sales
    WHERE net_sales > 0
    WINDOW so_far AS (
        PARTITION BY feed
        ORDER BY business_date NULLS LAST, code NULLS LAST, source_id NULLS LAST, net_sales
        ROWS UNBOUNDED PRECEDING)
)
SELECT *, (running_total * 100)::BIGINT // 500000
              - ((running_total - net_sales) * 100)::BIGINT // 500000 AS hits
FROM running
WHERE hits > 0
