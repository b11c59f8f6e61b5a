-- The cleansed lines of each order's latest extract.
SELECT trim(sls_ord_num, ' ') AS sls_ord_num, sls_prd_key, sls_cust_id,
       if(COLUMNS('sls_.*_dt') BETWEEN 10000000 AND 99999999,
          try_strptime(COLUMNS('sls_.*_dt')::VARCHAR, '%Y%m%d')::DATE, NULL),
       coalesce(abs(sls_price::BIGINT) * sls_quantity, if(sls_sales > 0, sls_sales, NULL)) AS sls_sales,
       sls_quantity,
       if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price,
       extract_dt
FROM (SELECT *
      FROM crm_sales_feed
      WHERE sls_ord_num IS NOT NULL
      QUALIFY extract_dt = max(extract_dt) OVER (PARTITION BY upper(trim(sls_ord_num, ' '))))
