WITH before AS (
    FROM (SELECT cst_id, COLUMNS('^cst_[^i]')::VARCHAR FROM silver_customers)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (cst_id))))
), after AS (
    FROM (SELECT cst_id, COLUMNS('^cst_[^i]')::VARCHAR FROM merge_customer_feed)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (cst_id))))
)
SELECT cst_id, column_name, if(before.cst_id IS NULL, 'insert', 'update') AS change_type,
       old_value, new_value
FROM after
LEFT JOIN before USING (cst_id, column_name)
WHERE old_value IS DISTINCT FROM new_value
