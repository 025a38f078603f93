-- uses: weekly_pnl
SELECT row_number() OVER (ORDER BY brand NULLS LAST, location_key, week_start_date NULLS LAST)
           AS row_no,
       brand, location_key, week_start_date, net_sales, cogs
FROM weekly_pnl
