SELECT order_year, category,
       row_number() OVER (PARTITION BY order_year, category ORDER BY revenue DESC, product_key)::INTEGER
           AS rank_no,
       product_key, product_number, product_name, units, revenue
FROM (SELECT year(order_date)::INTEGER AS order_year, category,
             product_key, product_number, product_name,
             coalesce(sum(quantity), 0)::BIGINT AS units,
             coalesce(sum(sales_amount), 0)::BIGINT AS revenue
      FROM star_lines
      WHERE product_key IS NOT NULL AND order_date IS NOT NULL
      GROUP BY ALL)
QUALIFY rank_no <= 5
