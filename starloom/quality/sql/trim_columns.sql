SELECT *, trim(cst_firstname, ' ') AS new_cst_firstname, trim(cst_lastname, ' ') AS new_cst_lastname
FROM crm_cust_info
