-- Each raw sales line with the cleansed form of the columns that cleansing changes.
SELECT *,
       trim(sls_ord_num, ' ') AS new_sls_ord_num,
       if(COLUMNS('sls_(.*)_dt') BETWEEN 10000000 AND 99999999,
          try_strptime(COLUMNS('sls_(.*)_dt')::VARCHAR, '%Y%m%d')::DATE, NULL) AS 'new_sls_\1_dt',
       coalesce(abs(sls_price::BIGINT) * sls_quantity, if(sls_sales > 0, sls_sales, NULL))
           AS new_sls_sales,
       if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS new_sls_price
FROM crm_sales_details
