SELECT before.*, after.* EXCLUDE (order_month),
       silver_amount - raw_amount AS repair_change,
       fact_amount - silver_amount AS fanout_change
FROM (SELECT date_trunc('month', new_sls_order_dt)::DATE AS order_month, count(*) AS raw_lines,
             coalesce(sum(sls_sales), 0)::BIGINT AS raw_amount,
             coalesce(sum(new_sls_sales), 0)::BIGINT AS silver_amount
      FROM sales_before_and_after GROUP BY 1) AS before
JOIN (SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS fact_lines,
             coalesce(sum(sales_amount), 0)::BIGINT AS fact_amount,
             count(*) FILTER (product_key IS NULL OR customer_key IS NULL) AS unmatched_lines
      FROM fact_sales GROUP BY 1) AS after
  ON before.order_month IS NOT DISTINCT FROM after.order_month
