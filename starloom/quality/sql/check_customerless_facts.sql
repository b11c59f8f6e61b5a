SELECT * FROM fact_sales ANTI JOIN dim_customers USING (customer_key)
