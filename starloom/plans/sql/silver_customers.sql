SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       coalesce(marital.label, 'n/a') AS cst_marital_status,
       coalesce(gender.label, 'n/a') AS cst_gndr,
       cst_create_date,
       TIMESTAMP '2025-01-01' AS dwh_create_time
FROM rank_customer_versions AS raw
LEFT JOIN code_labels AS marital
       ON marital.vocabulary = 'marital' AND marital.code = upper(trim(raw.cst_marital_status, ' '))
LEFT JOIN code_labels AS gender
       ON gender.vocabulary = 'crm_gender' AND gender.code = upper(trim(raw.cst_gndr, ' '))
WHERE flag_last = 1 AND cst_id IS NOT NULL
