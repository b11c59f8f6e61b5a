WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(sls_order_dt))::DATE AS cohort_month
          FROM known_customer_sales GROUP BY 1)
)
SELECT cohort_month,
       date_diff('month', cohort_month, sls_order_dt)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers,
       cohort_size,
       active_customers / cohort_size AS retention,
       coalesce(sum(sls_sales), 0)::BIGINT AS revenue
FROM known_customer_sales
JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
