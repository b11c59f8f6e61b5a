-- With merge_customer_feed as silver_customers.
-- With merge_product_feed as silver_products.
-- With merge_sales_feed as silver_sales.
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
       product_id, product_number, cost, customer_id, last_name, country
FROM star_lines
