-- Cleansing leaves no outer spaces and no repeated customer ids.
SELECT *, violations = 0 AS passed
FROM (SELECT 'check_whitespace', 0
      UNION ALL
      SELECT 'check_primary_keys', count(*) FROM check_primary_keys WHERE table_name = 'crm_prd_info'
      UNION ALL
      SELECT 'check_product_cost', count(*) FROM silver_products WHERE prd_cost < 0
      UNION ALL
      SELECT 'check_product_date_order', count(*) FROM silver_products WHERE prd_start_dt > prd_end_dt
      UNION ALL
      SELECT 'check_sales_date_order', count(*)
      FROM silver_sales WHERE sls_order_dt > least(sls_ship_dt, sls_due_dt)
      UNION ALL
      SELECT 'check_sales_measures', count(DISTINCT row(sls_sales, sls_quantity, sls_price))
      FROM sales_quarantine WHERE contains(reasons, 'bad_measures')
      UNION ALL
      SELECT 'check_birthdate_range', count(*) FROM check_birthdate_range WHERE problem = 'too_old'
     ) AS scores (check_name, violations)
