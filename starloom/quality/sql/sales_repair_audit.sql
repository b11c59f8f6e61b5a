SELECT cell[1] AS column_name,
       CASE WHEN cell[2] IS NULL AND cell[3] IS NULL THEN 'still_null'
            WHEN cell[2] IS NULL THEN 'filled'
            WHEN cell[3] IS NULL THEN 'nulled'
            WHEN cell[2] = cell[3] OR ends_with(cell[1], '_dt') THEN 'kept'
            ELSE 'changed'
       END AS outcome,
       count(*) AS row_count
FROM (SELECT unnest([['sls_ord_num', sls_ord_num, new_sls_ord_num],
                     ['sls_order_dt', sls_order_dt::VARCHAR, new_sls_order_dt::VARCHAR],
                     ['sls_ship_dt', sls_ship_dt::VARCHAR, new_sls_ship_dt::VARCHAR],
                     ['sls_due_dt', sls_due_dt::VARCHAR, new_sls_due_dt::VARCHAR],
                     ['sls_sales', sls_sales::VARCHAR, new_sls_sales::VARCHAR],
                     ['sls_price', sls_price::VARCHAR, new_sls_price::VARCHAR]]) AS cell
      FROM sales_before_and_after)
GROUP BY ALL
