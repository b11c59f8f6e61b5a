SELECT * FROM crm_prd_info WHERE (prd_cost >= 0) IS NOT TRUE
