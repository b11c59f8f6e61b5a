SELECT * FROM fact_sales ANTI JOIN dim_products USING (product_key)
