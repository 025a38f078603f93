-- uses: repair_location_dimension, date_dimension, placed_sales, placed_costs
SELECT 'dim_locations' AS table_name, count(*) AS row_count,
       count(DISTINCT location_key) AS locations, NULL::DATE AS first_date,
       NULL::DATE AS last_date, NULL::DECIMAL(23,2) AS amount
FROM repair_location_dimension
UNION ALL
SELECT 'dim_date', count(*), NULL, min(calendar_date), max(calendar_date), NULL
FROM date_dimension
UNION ALL
SELECT 'fct_sales', count(*), count(DISTINCT location_key), min(business_date), max(business_date),
       sum(net_sales)::DECIMAL(23,2)
FROM placed_sales
UNION ALL
SELECT 'fct_gl', count(*), count(DISTINCT location_key), min(business_date), max(business_date),
       sum(coalesce(cogs, labor))::DECIMAL(23,2)
FROM placed_costs
