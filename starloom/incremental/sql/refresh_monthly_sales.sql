SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
       count(*) FILTER (is_after) AS lines,
       count(DISTINCT upper(sls_ord_num)) FILTER (is_after) AS orders,
       coalesce(sum(sls_sales) FILTER (is_after), 0)::BIGINT AS revenue,
       coalesce(sum(if(is_after, sls_sales, -sls_sales)), 0)::BIGINT AS revenue_change,
       count(*) FILTER (upper(sls_ord_num) IN (SELECT upper(sls_ord_num) FROM latest_feed_lines)) > 0
           AS refreshed
FROM (SELECT *, true AS is_after FROM merge_sales_feed
      UNION ALL SELECT *, NULL, false FROM silver_sales)
GROUP BY 1
