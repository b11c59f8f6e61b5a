SELECT 'silver.' || table_name AS table_name, step_no, if(step_no < 3, 1, 2) AS run_no,
       row_count, null_values
FROM silver_totals
UNION ALL
SELECT 'gold.' || view_name,
       6 + list_position(['dim_customers', 'dim_products', 'fact_sales'], view_name), 2,
       row_count, null_values
FROM load_gold
