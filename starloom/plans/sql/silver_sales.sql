SELECT new_sls_ord_num AS sls_ord_num, sls_prd_key, sls_cust_id,
       new_sls_order_dt AS sls_order_dt, new_sls_ship_dt AS sls_ship_dt,
       new_sls_due_dt AS sls_due_dt,
       new_sls_sales AS sls_sales, sls_quantity, new_sls_price AS sls_price
FROM sales_before_and_after
