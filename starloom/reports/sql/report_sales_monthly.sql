SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(DISTINCT upper(order_number)) AS orders,
       count(DISTINCT customer_key) AS buyers,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM fact_sales
GROUP BY ALL
