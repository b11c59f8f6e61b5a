SELECT (year(age(DATE '2025-01-01', birthdate)) // 10 * 10)::INTEGER AS age_band,
       gender, marital_status,
       count(DISTINCT customer.customer_key) AS customers,
       count(DISTINCT fact.customer_key) AS buyers,
       coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       revenue / nullif(buyers, 0) AS revenue_per_buyer
FROM dim_customers AS customer
LEFT JOIN fact_sales AS fact ON fact.customer_key = customer.customer_key
GROUP BY 1, 2, 3
