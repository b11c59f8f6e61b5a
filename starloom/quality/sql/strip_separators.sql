SELECT *, translate(cid, '-', '') AS new_cid FROM erp_loc_a101
