SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       coalesce(marital.label, 'n/a') AS cst_marital_status,
       coalesce(gender.label, 'n/a') AS cst_gndr,
       cst_create_date, extract_dt
FROM (SELECT *
      FROM (SELECT * FROM crm_cust_feed UNION ALL SELECT *, NULL FROM crm_cust_info)
      WHERE cst_id IS NOT NULL
      QUALIFY row_number() OVER (
          PARTITION BY cst_id
          ORDER BY cst_create_date DESC NULLS LAST, extract_dt DESC NULLS LAST,
                   cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
                   cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) = 1) AS raw
LEFT JOIN code_labels AS marital
       ON marital.vocabulary = 'marital' AND marital.code = upper(trim(raw.cst_marital_status, ' '))
LEFT JOIN code_labels AS gender
       ON gender.vocabulary = 'crm_gender' AND gender.code = upper(trim(raw.cst_gndr, ' '))
