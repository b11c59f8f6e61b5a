SELECT COLUMNS('^sls_'), new_sls_price FROM sales_before_and_after
