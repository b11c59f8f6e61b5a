SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST)
           AS customer_key,
       *
FROM customer_attributes
