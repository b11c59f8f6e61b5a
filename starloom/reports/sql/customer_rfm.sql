SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (SELECT customer_id,
             (DATE '2025-01-01' - max(sls_order_dt))::INTEGER AS recency_days,
             count(DISTINCT upper(sls_ord_num)) AS orders,
             coalesce(sum(sls_sales), 0)::BIGINT AS revenue
      FROM known_customer_sales
      WHERE sls_order_dt < DATE '2025-01-01'
      GROUP BY 1)
