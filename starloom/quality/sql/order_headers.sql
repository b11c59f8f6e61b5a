SELECT upper(sls_ord_num) AS order_number,
       if(count(DISTINCT sls_cust_id) = 1, max(sls_cust_id), NULL) AS customer_id,
       min(sls_order_dt) AS order_date,
       max(sls_ship_dt) AS last_shipping_date,
       count(*) AS lines,
       count(*) - count(DISTINCT row(sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
                                     sls_sales, sls_quantity, sls_price)) AS repeated_lines,
       coalesce(sum(sls_quantity), 0)::BIGINT AS units,
       coalesce(sum(sls_sales), 0)::BIGINT AS revenue,
       count(DISTINCT sls_cust_id) < 2 AND count(DISTINCT sls_order_dt) < 2 AS is_consistent
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY 1
