SELECT customer_id,
       count(*) AS purchase_days,
       list(gap ORDER BY sls_order_dt)[2] AS first_gap_days,
       quantile_disc(gap, 0.5) AS median_gap_days,
       max(gap) AS max_gap_days,
       avg(gap) AS mean_gap_days
FROM (SELECT *, (sls_order_dt - lag(sls_order_dt) OVER purchases)::INTEGER AS gap
      FROM (SELECT DISTINCT customer_id, sls_order_dt FROM known_customer_sales)
      WINDOW purchases AS (PARTITION BY customer_id ORDER BY sls_order_dt))
GROUP BY 1
