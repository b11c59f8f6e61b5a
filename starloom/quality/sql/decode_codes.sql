SELECT raw.*,
       coalesce(marital.label, 'n/a') AS new_cst_marital_status,
       coalesce(gender.label, 'n/a') AS new_cst_gndr
FROM crm_cust_info AS raw
LEFT JOIN code_labels AS marital
       ON marital.vocabulary = 'marital' AND marital.code = upper(trim(cst_marital_status, ' '))
LEFT JOIN code_labels AS gender
       ON gender.vocabulary = 'crm_gender' AND gender.code = upper(trim(cst_gndr, ' '))
