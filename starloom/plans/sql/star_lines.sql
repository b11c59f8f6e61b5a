-- Each fact row with all columns of its two dimension rows.
SELECT *
FROM fact_sales
LEFT JOIN dim_products USING (product_key)
LEFT JOIN dim_customers USING (customer_key)
