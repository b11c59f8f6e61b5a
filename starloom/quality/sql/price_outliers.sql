SELECT sls_ord_num AS order_number, upper(rtrim(sls_prd_key, ' ')) AS product_number,
       sls_order_dt AS order_date, sls_quantity AS quantity, sls_price AS price,
       quantile_disc(sls_price, 0.5) OVER (PARTITION BY upper(rtrim(sls_prd_key, ' ')))
           AS median_price
FROM silver_sales
WHERE sls_prd_key IS NOT NULL AND sls_price > 0
QUALIFY price > 5 * median_price OR 5 * price < median_price
