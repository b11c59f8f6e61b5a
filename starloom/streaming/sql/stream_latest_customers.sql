SELECT * EXCLUDE (dwh_create_time)
FROM silver_customers
JOIN (SELECT cst_id, count(*) AS rows_seen FROM crm_cust_info GROUP BY 1) USING (cst_id)
