SELECT *, translate(prd_key[:5], '-', '_') AS new_cat_id, prd_key[7:] AS new_prd_key
FROM crm_prd_info
