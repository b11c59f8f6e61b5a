SELECT sls_sales, sls_quantity, sls_price, count(*) AS row_count
FROM crm_sales_details
WHERE (least(sls_sales, sls_quantity, sls_price) > 0
       AND sls_sales = sls_quantity::HUGEINT * sls_price) IS NOT TRUE
GROUP BY ALL
