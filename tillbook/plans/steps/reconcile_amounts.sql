-- uses: validate_conformed_sales
SELECT toast_net, qu_net, conformed_net, difference FROM validate_conformed_sales
