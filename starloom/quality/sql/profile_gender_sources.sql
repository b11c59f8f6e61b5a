SELECT cst_gndr AS crm_gender, gen AS erp_gender, gender AS resolved_gender,
       coalesce(cst_gndr || gen IN ('MaleFemale', 'FemaleMale'), false) AS is_conflict,
       count(DISTINCT cst_id) AS customers
FROM prefer_source
GROUP BY ALL
