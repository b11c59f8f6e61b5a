WITH text_columns (table_name, names) AS (
    SELECT unnest(['crm_cust_info', 'crm_cust_feed']),
           ['cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr']
    UNION ALL SELECT unnest(['crm_prd_info', 'crm_prd_feed']), ['prd_key', 'prd_nm', 'prd_line']
    UNION ALL SELECT unnest(['crm_sales_details', 'crm_sales_feed']), ['sls_ord_num', 'sls_prd_key']
    UNION ALL SELECT 'erp_cust_az12', ['cid', 'gen']
    UNION ALL SELECT 'erp_loc_a101', ['cid', 'cntry']
    UNION ALL SELECT 'erp_px_cat_g1v2', ['id', 'cat', 'subcat', 'maintenance']
), texts (table_name, cells) AS (
    SELECT 'crm_cust_info', [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] FROM crm_cust_info
    UNION ALL
    SELECT 'crm_cust_feed', [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] FROM crm_cust_feed
    UNION ALL SELECT 'crm_prd_info', [prd_key, prd_nm, prd_line] FROM crm_prd_info
    UNION ALL SELECT 'crm_prd_feed', [prd_key, prd_nm, prd_line] FROM crm_prd_feed
    UNION ALL SELECT 'crm_sales_details', [sls_ord_num, sls_prd_key] FROM crm_sales_details
    UNION ALL SELECT 'crm_sales_feed', [sls_ord_num, sls_prd_key] FROM crm_sales_feed
    UNION ALL SELECT 'erp_cust_az12', [cid, gen] FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', [cid, cntry] FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', [id, cat, subcat, maintenance] FROM erp_px_cat_g1v2
), measured AS (
    SELECT table_name, column_name, max(length(cells[place]))::INTEGER AS max_length,
           count(*) FILTER (length(cells[place]) > 50) AS too_long, count(cells) AS n
    FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM text_columns)
    LEFT JOIN texts USING (table_name)
    GROUP BY ALL
)
SELECT table_name, column_name, max_length, too_long,
       if(max(too_long) OVER whole > 0, 'refused', 'accepted') AS status,
       if(max(too_long) OVER whole > 0, 0, n) AS rows_stored
FROM measured
WINDOW whole AS (PARTITION BY table_name)
