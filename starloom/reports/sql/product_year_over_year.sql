WITH yearly AS (
    SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, year(sls_order_dt)::INTEGER AS order_year,
           coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM silver_sales
    WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       previous.revenue AS previous_revenue,
       if(previous.revenue > 0, (this.revenue - previous.revenue) / previous.revenue, NULL) AS growth,
       avg(this.revenue) OVER (PARTITION BY this.product_number) AS average_revenue
FROM yearly AS this
LEFT JOIN yearly AS previous
       ON previous.product_number = this.product_number AND previous.order_year = this.order_year - 1
