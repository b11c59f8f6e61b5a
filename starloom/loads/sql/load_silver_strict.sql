WITH fatal AS (
    SELECT count(*) AS lines
    FROM sales_before_and_after
    WHERE (length(sls_order_dt::VARCHAR) = 8 AND new_sls_order_dt IS NULL)
       OR (length(sls_ship_dt::VARCHAR) = 8 AND new_sls_ship_dt IS NULL)
       OR (length(sls_due_dt::VARCHAR) = 8 AND new_sls_due_dt IS NULL)
       OR new_sls_sales NOT BETWEEN -2147483648 AND 2147483647
)
SELECT table_name, step_no,
       CASE WHEN lines = 0 OR step_no < 3 THEN 'loaded' WHEN step_no = 3 THEN 'failed' ELSE 'skipped' END
           AS status,
       if(step_no = 3, lines, 0) AS fatal_rows,
       if(status = 'loaded', row_count, 0) AS row_count
FROM (SELECT *, (SELECT lines FROM fatal) AS lines FROM silver_totals)
