SELECT category, country, year(order_date)::INTEGER AS order_year,
       count(*) AS lines,
       count(DISTINCT upper(order_number)) AS orders,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM star_lines
GROUP BY ALL
