SELECT *, count(*) AS row_count,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY raw_value NULLS FIRST)
           AS sort_no
FROM (SELECT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
      UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
      UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
      UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
      UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
      UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
     ) AS cells (table_name, column_name, raw_value)
GROUP BY table_name, column_name, raw_value
