SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name,
       cat_id AS category_id, cat AS category, subcat AS subcategory, maintenance,
       prd_cost AS cost, prd_line AS product_line, prd_start_dt AS start_date
FROM current_versions
LEFT JOIN silver_categories ON upper(id) = upper(rtrim(cat_id, ' '))
