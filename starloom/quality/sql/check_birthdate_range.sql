SELECT bdate, if(bdate > DATE '2025-01-01', 'future', 'too_old') AS problem, count(*) AS row_count
FROM erp_cust_az12
WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2025-01-01'
GROUP BY ALL
