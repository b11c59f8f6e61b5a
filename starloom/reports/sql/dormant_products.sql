SELECT product_key, product_number, product_name, category, start_date,
       max(sls_order_dt) AS last_order_date,
       (DATE '2025-01-01' - max(sls_order_dt))::INTEGER AS idle_days
FROM dim_products
LEFT JOIN (SELECT * FROM silver_sales WHERE sls_order_dt < DATE '2025-01-01')
       ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(product_number, ' '))
GROUP BY ALL
HAVING count(*) FILTER (year(sls_order_dt) = 2024) = 0
