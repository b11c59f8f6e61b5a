SELECT *, regexp_replace(cid, '^nas', '', 'i') AS new_cid FROM erp_cust_az12
