SELECT extract_dt, count(*) AS lines,
       count(*) FILTER (order_date IS NULL) AS bad_order_dates,
       count(*) FILTER (extract_dt - order_date > 7) AS late_lines,
       count(*) FILTER (sls_order_dt > least(sls_ship_dt, sls_due_dt)) AS bad_date_order,
       count(*) - count(*) FILTER (least(sls_sales, sls_quantity, sls_price) > 0
                                   AND sls_sales = sls_quantity::HUGEINT * sls_price) AS bad_measures,
       count(*) - count(*) FILTER (sls_cust_id IN (SELECT cst_id FROM crm_cust_info))
           AS unknown_customers
FROM (SELECT *, if(sls_order_dt BETWEEN 10000000 AND 99999999,
                   try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE, NULL) AS order_date
      FROM crm_sales_feed)
GROUP BY 1
