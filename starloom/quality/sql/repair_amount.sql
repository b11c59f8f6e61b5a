SELECT COLUMNS('^sls_'), new_sls_sales FROM sales_before_and_after
