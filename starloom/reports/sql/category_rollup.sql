SELECT *,
       revenue / nullif(CASE depth WHEN 1 THEN sum(revenue) OVER (PARTITION BY depth)
                                   WHEN 2 THEN sum(revenue) OVER (PARTITION BY depth, category)
                                   WHEN 3 THEN sum(revenue) OVER (PARTITION BY depth, category, subcategory)
                        END, 0) AS share_of_parent
FROM (SELECT (3 - grouping(category) - grouping(subcategory) - grouping(product_key))::INTEGER AS depth,
             category, subcategory, product_key,
             count(DISTINCT upper(order_number)) AS orders,
             coalesce(sum(sales_amount), 0)::BIGINT AS revenue
      FROM star_lines
      GROUP BY ROLLUP (category, subcategory, product_key)
      HAVING count(*) > 0)
