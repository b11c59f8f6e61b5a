SELECT sls_order_dt AS order_date, count(*) AS lines,
       coalesce(sum(sls_quantity), 0)::BIGINT AS units,
       coalesce(sum(sls_sales), 0)::BIGINT AS revenue,
       max(sls_sales) AS largest_line
FROM silver_sales
GROUP BY 1
