-- The dated sales lines of customers whom the CRM knows.
SELECT *, sls_cust_id AS customer_id
FROM silver_sales
WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info)
