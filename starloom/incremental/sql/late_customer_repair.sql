SELECT sls_cust_id AS customer_id, customer_key, first_seen AS resolved_on,
       count(*) AS lines, coalesce(sum(sls_sales), 0)::BIGINT AS revenue
FROM silver_sales
ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
LEFT JOIN stable_customer_keys AS lasting ON lasting.customer_id = sls_cust_id
WHERE sls_cust_id IS NOT NULL
GROUP BY ALL
