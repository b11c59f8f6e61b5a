SELECT *, violations = 0 AS passed
FROM (SELECT 'check_primary_keys', count(*) FROM check_primary_keys
      UNION ALL SELECT 'check_whitespace', count(*) FROM check_whitespace
      UNION ALL SELECT 'check_product_cost', count(*) FROM check_product_cost
      UNION ALL SELECT 'check_product_date_order', count(*) FROM check_product_date_order
      UNION ALL SELECT 'check_sales_foreign_keys', count(*) FROM check_sales_foreign_keys
      UNION ALL SELECT 'check_sales_int_dates', count(*) FROM check_sales_int_dates
      UNION ALL SELECT 'check_sales_date_order', count(*) FROM check_sales_date_order
      UNION ALL SELECT 'check_sales_measures', count(*) FROM check_sales_measures
      UNION ALL SELECT 'check_birthdate_range', count(*) FROM check_birthdate_range
     ) AS scores (check_name, violations)
