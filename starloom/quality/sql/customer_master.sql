WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY create_date DESC NULLS LAST, customer_key) AS place
    FROM dim_customers JOIN customer_identity_groups USING (customer_id)
), people AS (
    SELECT master_id, any_value(group_size) AS accounts,
           arg_min(first_name, place) FILTER (first_name NOT IN ('', 'n/a')) AS first_name,
           arg_min(last_name, place) FILTER (last_name NOT IN ('', 'n/a')) AS last_name,
           arg_min(country, place) FILTER (country NOT IN ('', 'n/a')) AS country,
           arg_min(marital_status, place) FILTER (marital_status NOT IN ('', 'n/a')) AS marital_status,
           arg_min(gender, place) FILTER (gender NOT IN ('', 'n/a')) AS gender,
           arg_min(birthdate, place) FILTER (birthdate >= DATE '1924-01-01') AS birthdate
    FROM ordered GROUP BY 1
), bought AS (
    SELECT master_id, count(DISTINCT upper(sls_ord_num)) AS n, sum(sls_sales) AS amount
    FROM silver_sales JOIN customer_identity_groups ON customer_id = sls_cust_id GROUP BY 1
)
SELECT people.*, coalesce(n, 0) AS orders, coalesce(amount, 0)::BIGINT AS revenue
FROM people LEFT JOIN bought USING (master_id)
