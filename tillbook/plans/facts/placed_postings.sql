-- uses: placed_sales, placed_costs
SELECT *, true AS is_sale FROM placed_sales
UNION ALL BY NAME
SELECT *, false AS is_sale FROM placed_costs
