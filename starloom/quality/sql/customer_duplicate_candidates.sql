-- levenshtein counts bytes, so each character is first replaced by its place in the pair's names.
WITH people AS (
    SELECT DISTINCT cst_id, bdate, lower(cst_firstname) AS given, lower(cst_lastname) AS family
    FROM silver_customers
    JOIN silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
    WHERE cst_firstname != '' AND cst_lastname != '' AND bdate >= DATE '1924-01-01'
), pairs AS (
    SELECT DISTINCT a.cst_id AS customer_id_a, b.cst_id AS customer_id_b,
           [a.given, b.given, a.family, b.family] AS names
    FROM people AS a JOIN people AS b ON a.bdate = b.bdate AND a.cst_id < b.cst_id
), recoded AS (
    SELECT *, [array_to_string([chr(instr(array_to_string(names, ''), letter)::INTEGER)
                                FOR letter IN string_split(name, '')], '') FOR name IN names] AS bytes
    FROM pairs
)
SELECT customer_id_a, customer_id_b,
       (levenshtein(bytes[1], bytes[2]) + levenshtein(bytes[3], bytes[4]))::INTEGER AS distance
FROM recoded
WHERE distance <= 1
