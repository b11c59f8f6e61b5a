SELECT raw.*, coalesce(label, nullif(trim(cntry, ' '), ''), 'n/a') AS new_cntry
FROM erp_loc_a101 AS raw
LEFT JOIN code_labels ON vocabulary = 'country' AND code = upper(trim(cntry, ' '))
