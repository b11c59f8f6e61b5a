SELECT prd_id,
       translate(prd_key[:5], '-', '_') AS cat_id,
       prd_key[7:] AS prd_key,
       trim(prd_nm, ' ') AS prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       coalesce(label, 'n/a') AS prd_line,
       prd_start_dt::DATE AS prd_start_dt,
       new_prd_end_dt AS prd_end_dt,
       TIMESTAMP '2025-01-01' AS dwh_create_time
FROM close_intervals AS raw
LEFT JOIN code_labels ON vocabulary = 'line' AND code = upper(trim(raw.prd_line, ' '))
