-- uses: matched_sales
WITH weekly AS (
    SELECT date_trunc('week', business_date)::DATE AS week_start_date,
           coalesce(sum(net_sales * matches) FILTER (feed = 'toast'), 0)::DECIMAL(23,2)
               AS net_before,
           coalesce(sum(net_sales * matches) FILTER (feed = 'qu'), 0)::DECIMAL(23,2) AS recovered,
           coalesce(sum(net_sales * matches), 0)::DECIMAL(23,2) AS net_after,
           coalesce(sum(net_sales) FILTER (matches = 0), 0)::DECIMAL(23,2) AS still_unmapped
    FROM matched_sales
    GROUP BY ALL
)
SELECT *, recovered / nullif(net_after, 0) AS understated_pct FROM weekly
