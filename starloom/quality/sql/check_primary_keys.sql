SELECT table_name, key_value, count(*) AS row_count
FROM (SELECT 'crm_cust_info' AS table_name, cst_id AS key_value FROM crm_cust_info
      UNION ALL SELECT 'crm_prd_info', prd_id FROM crm_prd_info)
GROUP BY ALL
HAVING key_value IS NULL OR row_count > 1
