SELECT *, violations = 0 AS passed
FROM (SELECT 'check_customer_fanout', (SELECT count(*) FROM dim_customers), count(*)
      FROM check_customer_fanout
      UNION ALL
      SELECT 'check_current_product_unique', (SELECT count(*) FROM dim_products), count(*)
      FROM check_current_product_unique
      UNION ALL
      SELECT 'check_orphan_facts', (SELECT count(*) FROM fact_sales), count(*)
      FROM check_orphan_facts
     ) AS scores (check_name, rows_checked, violations)
