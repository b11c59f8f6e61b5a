SELECT * FROM crm_sales_details WHERE sls_order_dt <= 0
