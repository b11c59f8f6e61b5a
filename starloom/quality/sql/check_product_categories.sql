SELECT upper(rtrim(cat_id, ' ')) AS category_id, count(*) AS row_count
FROM current_versions
ANTI JOIN silver_categories ON upper(id) = upper(rtrim(cat_id, ' '))
GROUP BY 1
