SELECT 'product' AS broken_link, *
FROM crm_sales_details
WHERE upper(rtrim(sls_prd_key, ' ')) NOT IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products)
UNION ALL
SELECT 'customer', *
FROM crm_sales_details
WHERE sls_cust_id NOT IN (SELECT cst_id FROM silver_customers)
