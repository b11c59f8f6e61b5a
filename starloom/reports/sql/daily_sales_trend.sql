WITH days AS (
    SELECT sls_order_dt AS order_date, count(*) AS lines, coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
)
SELECT this.*,
       (sum(past.revenue) FILTER (this.order_date - past.order_date < 7))::BIGINT AS revenue_7d,
       (sum(past.revenue) FILTER (this.order_date - past.order_date < 28))::BIGINT AS revenue_28d,
       (sum(past.revenue) FILTER (year(this.order_date) = year(past.order_date)))::BIGINT
           AS revenue_ytd,
       max(past.revenue) FILTER (this.order_date - past.order_date = 364) AS revenue_year_ago
FROM days AS this
JOIN days AS past ON past.order_date BETWEEN this.order_date - 366 AND this.order_date
GROUP BY ALL
