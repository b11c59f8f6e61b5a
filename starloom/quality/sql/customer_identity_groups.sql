WITH RECURSIVE holders AS (
    SELECT DISTINCT cst_id, upper(rtrim(cst_key, ' ')) AS number
    FROM crm_cust_info WHERE cst_id IS NOT NULL
), links AS (
    SELECT a.cst_id AS here, b.cst_id AS there
    FROM holders AS a JOIN holders AS b USING (number) WHERE number != ''
    UNION SELECT customer_id_a, customer_id_b FROM customer_duplicate_candidates
    UNION SELECT customer_id_b, customer_id_a FROM customer_duplicate_candidates
), reach (customer_id, reached) AS (
    SELECT cst_id, cst_id FROM holders
    UNION SELECT customer_id, there FROM reach JOIN links ON here = reached
)
SELECT customer_id, min(reached) AS master_id, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY 1
