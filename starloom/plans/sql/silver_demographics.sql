SELECT if(upper(cid[:3]) = 'NAS', cid[4:], cid) AS cid,
       if(bdate <= DATE '2025-01-01', bdate, NULL) AS bdate,
       coalesce(label, 'n/a') AS gen,
       TIMESTAMP '2025-01-01' AS dwh_create_time
FROM erp_cust_az12 AS raw
LEFT JOIN code_labels ON vocabulary = 'erp_gender' AND code = upper(trim(raw.gen, ' '))
