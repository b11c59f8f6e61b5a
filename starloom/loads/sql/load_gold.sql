SELECT view_name, row_count, (row_count * len(filled) - list_sum(filled))::BIGINT AS null_values,
       customer_keys, product_keys
FROM (SELECT 'dim_customers', count(*), [UNPACK(count(COLUMNS(*)))], count(*), NULL
      FROM dim_customers
      UNION ALL
      SELECT 'dim_products', count(*), [UNPACK(count(COLUMNS(*)))], NULL, count(*)
      FROM dim_products
      UNION ALL
      SELECT 'fact_sales', count(*), [UNPACK(count(COLUMNS(*)))],
             count(DISTINCT customer_key), count(DISTINCT product_key)
      FROM fact_sales
     ) AS counts (view_name, row_count, filled, customer_keys, product_keys)
