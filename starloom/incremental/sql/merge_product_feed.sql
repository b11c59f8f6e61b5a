WITH accepted AS (
    SELECT * EXCLUDE (extract_dt)
    FROM crm_prd_feed
    WHERE prd_id IS NOT NULL AND prd_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY prd_id
        ORDER BY extract_dt DESC, prd_key, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
                 prd_line NULLS FIRST, prd_start_dt NULLS FIRST, prd_end_dt NULLS FIRST) = 1
), merged AS (
    SELECT *,
           lead(prd_start_dt::DATE - 1) OVER (
               PARTITION BY upper(rtrim(prd_key, ' '))
               ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST,
                        prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST,
                        prd_end_dt NULLS FIRST) AS last_day
    FROM (SELECT * FROM accepted UNION ALL SELECT * FROM crm_prd_info ANTI JOIN accepted USING (prd_id))
)
SELECT prd_id,
       translate(prd_key[:5], '-', '_') AS cat_id,
       prd_key[7:] AS prd_key,
       trim(prd_nm, ' ') AS prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       coalesce(label, 'n/a') AS prd_line,
       prd_start_dt::DATE AS prd_start_dt,
       last_day AS prd_end_dt
FROM merged
LEFT JOIN code_labels ON vocabulary = 'line' AND code = upper(trim(merged.prd_line, ' '))
