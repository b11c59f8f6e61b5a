SELECT *, prd_start_dt::DATE AS new_prd_start_dt FROM crm_prd_info
