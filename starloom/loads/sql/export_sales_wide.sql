SELECT year(order_date)::INTEGER AS order_year, order_number, order_date,
       product_number, product_name, category, subcategory, product_line, cost,
       customer_id, country, gender, birthdate, sales_amount, quantity, price
FROM star_lines
