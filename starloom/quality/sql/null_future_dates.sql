SELECT *, if(bdate <= DATE '2025-01-01', bdate, NULL) AS new_bdate FROM erp_cust_az12
