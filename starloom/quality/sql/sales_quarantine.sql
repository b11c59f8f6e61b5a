SELECT *
FROM (SELECT *, concat_ws(',',
          if(length(sls_ord_num) > 0, NULL, 'no_order_number'),
          if(sls_order_dt IS NULL, 'no_order_date', NULL),
          if(sls_order_dt > least(sls_ship_dt, sls_due_dt), 'date_order', NULL),
          if(least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_price * sls_quantity,
             NULL, 'bad_measures'),
          if(upper(rtrim(sls_prd_key, ' ')) IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products),
             NULL, 'unknown_product'),
          if(sls_cust_id IN (SELECT cst_id FROM crm_cust_info), NULL, 'unknown_customer')) AS reasons
      FROM silver_sales)
WHERE reasons != ''
