-- uses: validate_conformed_sales
SELECT toast_orphans, qu_orphans FROM validate_conformed_sales
