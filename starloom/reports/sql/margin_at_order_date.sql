SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_order_dt AS order_date,
       sls_quantity AS quantity, sls_sales AS sales_amount, prd_id AS product_id, prd_cost AS cost,
       sls_sales - sls_quantity::BIGINT * prd_cost AS margin
FROM (SELECT *, row_number() OVER () AS line_no FROM silver_sales)
LEFT JOIN silver_products
       ON upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' ')) AND prd_start_dt <= sls_order_dt
QUALIFY row_number() OVER (PARTITION BY line_no
                           ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC) = 1
