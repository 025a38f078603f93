-- uses: matched_sales, placed_sales
WITH figures AS (
    SELECT count(*) FILTER (feed = 'toast') AS toast_rows,
           count(*) FILTER (feed = 'qu') AS qu_rows,
           (SELECT count(*) FROM placed_sales) AS conformed_rows,
           count(*) FILTER (feed = 'toast' AND matches = 0) AS toast_orphans,
           count(*) FILTER (feed = 'qu' AND matches = 0) AS qu_orphans,
           coalesce(sum(net_sales) FILTER (feed = 'toast'), 0)::DECIMAL(23,2) AS toast_net,
           coalesce(sum(net_sales) FILTER (feed = 'qu'), 0)::DECIMAL(23,2) AS qu_net,
           (SELECT coalesce(sum(net_sales), 0)::DECIMAL(23,2) FROM placed_sales) AS conformed_net
    FROM matched_sales
)
SELECT *, (toast_net + qu_net - conformed_net)::DECIMAL(23,2) AS difference,
       toast_orphans + qu_orphans = 0 AND conformed_rows = toast_rows + qu_rows
           AND toast_net + qu_net = conformed_net AS passed
FROM figures
