SELECT *,
       row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                    cst_lastname NULLS FIRST, cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST
       ) AS flag_last
FROM crm_cust_info
