SELECT *, revenue - units * cost AS margin
FROM (SELECT product_key, product_number, product_name, category, cost,
             count(DISTINCT upper(order_number)) AS orders,
             count(DISTINCT customer_key) AS buyers,
             coalesce(sum(quantity), 0)::BIGINT AS units,
             coalesce(sum(sales_amount), 0)::BIGINT AS revenue
      FROM star_lines
      GROUP BY ALL)
