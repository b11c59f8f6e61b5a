SELECT upper(rtrim(number, ' ')) AS customer_number,
       count(*) FILTER (source = 'crm') AS crm_rows,
       count(*) FILTER (source = 'demographics') AS demographic_rows,
       count(*) FILTER (source = 'locations') AS location_rows
FROM (SELECT 'crm' AS source, cst_key AS number FROM silver_customers
      UNION ALL SELECT 'demographics', cid FROM silver_demographics
      UNION ALL SELECT 'locations', cid FROM silver_locations)
WHERE number IS NOT NULL
GROUP BY 1
HAVING [crm_rows, demographic_rows, location_rows] != [1, 1, 1]
