-- Rows, null cells and cells marked n/a in each cleansed table.
SELECT table_name, step_no, rows_read, row_count,
       (row_count * len(filled) - list_sum(filled))::BIGINT AS null_values,
       coalesce(list_sum(marked), 0)::BIGINT AS na_values
FROM (SELECT 'crm_cust_info', 1, (SELECT count(*) FROM crm_cust_info), count(*),
             [UNPACK(count(COLUMNS(*)))], [UNPACK(count_if(COLUMNS(*)::VARCHAR = 'n/a'))]
      FROM silver_customers
      UNION ALL
      SELECT 'crm_prd_info', 2, (SELECT count(*) FROM crm_prd_info), count(*),
             [UNPACK(count(COLUMNS(*)))], [UNPACK(count_if(COLUMNS(*)::VARCHAR = 'n/a'))]
      FROM silver_products
      UNION ALL
      SELECT 'crm_sales_details', 3, (SELECT count(*) FROM crm_sales_details), count(*),
             [UNPACK(count(COLUMNS(*)))], [UNPACK(count_if(COLUMNS(*)::VARCHAR = 'n/a'))]
      FROM silver_sales
      UNION ALL
      SELECT 'erp_cust_az12', 4, (SELECT count(*) FROM erp_cust_az12), count(*),
             [UNPACK(count(COLUMNS(*)))], [UNPACK(count_if(COLUMNS(*)::VARCHAR = 'n/a'))]
      FROM silver_demographics
      UNION ALL
      SELECT 'erp_loc_a101', 5, (SELECT count(*) FROM erp_loc_a101), count(*),
             [UNPACK(count(COLUMNS(*)))], [UNPACK(count_if(COLUMNS(*)::VARCHAR = 'n/a'))]
      FROM silver_locations
      UNION ALL
      SELECT 'erp_px_cat_g1v2', 6, (SELECT count(*) FROM erp_px_cat_g1v2), count(*),
             [UNPACK(count(COLUMNS(*)))], [UNPACK(count_if(COLUMNS(*)::VARCHAR = 'n/a'))]
      FROM silver_categories
     ) AS counts (table_name, step_no, rows_read, row_count, filled, marked)
