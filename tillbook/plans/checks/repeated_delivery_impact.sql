-- uses: feed_sales
WITH sales AS (
    SELECT *, source_id IS NOT NULL AND row_number() OVER best_first > 1 AS is_surplus
    FROM feed_sales
    WINDOW best_first AS (
        PARTITION BY feed, source_id
        ORDER BY export_date DESC, net_sales DESC NULLS LAST, business_date DESC NULLS LAST)
)
SELECT feed, date_trunc('month', business_date)::DATE AS month_start, count(*) AS row_count,
       coalesce(sum(s.net_sales), 0)::DECIMAL(23,2) AS net_sales,
       count(*) FILTER (is_surplus) AS surplus_rows,
       coalesce(sum(s.net_sales) FILTER (is_surplus), 0)::DECIMAL(23,2) AS surplus_net
FROM sales s
GROUP BY ALL
