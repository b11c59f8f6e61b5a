SELECT raw.*, coalesce(prd_cost, 0) AS new_prd_cost, coalesce(label, 'n/a') AS new_prd_line
FROM crm_prd_info AS raw
LEFT JOIN code_labels ON vocabulary = 'line' AND code = upper(trim(prd_line, ' '))
