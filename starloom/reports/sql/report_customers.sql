SELECT customer_key, customer_id, first_name, last_name, country,
       count(DISTINCT upper(order_number)) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM star_lines
GROUP BY ALL
