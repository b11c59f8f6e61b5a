SELECT trim(COLUMNS(*), ' '), TIMESTAMP '2025-01-01' AS dwh_create_time
FROM erp_px_cat_g1v2
