SELECT product_number, revenue, rank_no, so_far / overall AS cumulative_share,
       CASE WHEN 100 * (so_far - revenue) < 80 * overall THEN 'A'
            WHEN 100 * (so_far - revenue) < 95 * overall THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM (SELECT *, row_number() OVER best_first AS rank_no, sum(revenue) OVER best_first AS so_far,
             sum(revenue) OVER () AS overall
      FROM (SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, sum(sls_sales)::BIGINT AS revenue
            FROM silver_sales WHERE sls_prd_key IS NOT NULL GROUP BY 1 HAVING revenue > 0)
      WINDOW best_first AS (ORDER BY revenue DESC, product_number))
