-- uses: validate_conformed_sales
SELECT toast_rows, qu_rows, conformed_rows FROM validate_conformed_sales
