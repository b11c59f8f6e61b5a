SELECT table_name, step_no, 'loaded' AS status, rows_read, row_count AS rows_written,
       null_values, na_values
FROM silver_totals
