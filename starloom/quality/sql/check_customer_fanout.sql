SELECT customer_id AS cst_id, demographic_rows, location_rows, count(*) AS row_count
FROM dim_customers AS customer
JOIN source_key_coverage AS coverage
  ON coverage.customer_number = upper(rtrim(customer.customer_number, ' '))
GROUP BY ALL
HAVING row_count > 1
