SELECT COLUMNS('^sls_'), new_sls_order_dt, new_sls_ship_dt, new_sls_due_dt
FROM sales_before_and_after
