SELECT customer_id,
       row_number() OVER (ORDER BY first_seen NULLS FIRST, customer_id) AS customer_key,
       first_seen
FROM (SELECT cst_id AS customer_id, min(extract_dt) AS first_seen
      FROM crm_cust_feed ANTI JOIN crm_cust_info USING (cst_id) GROUP BY 1
      UNION SELECT cst_id, NULL FROM crm_cust_info)
WHERE customer_id IS NOT NULL
