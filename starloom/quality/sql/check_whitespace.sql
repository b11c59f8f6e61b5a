SELECT *, count(*) AS row_count,
       starts_with(raw_value, ' ') AS leading_space, ends_with(raw_value, ' ') AS trailing_space
FROM (SELECT 'crm_cust_info', 'cst_firstname', cst_firstname FROM crm_cust_info
      UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
      UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
      UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
      UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
      UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
      UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
     ) AS cells (table_name, column_name, raw_value)
WHERE starts_with(raw_value, ' ') OR ends_with(raw_value, ' ')
GROUP BY ALL
