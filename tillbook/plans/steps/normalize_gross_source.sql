-- uses: feed_sales
SELECT feed, source_id, code, business_date, net_sales FROM feed_sales WHERE feed = 'qu'
