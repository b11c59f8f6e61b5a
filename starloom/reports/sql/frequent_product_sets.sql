WITH RECURSIVE overall AS (
    SELECT count(DISTINCT basket) AS baskets FROM basket_items
), occurrences (basket, products) AS (
    SELECT basket, [product] FROM basket_items
    UNION ALL
    SELECT basket, list_append(products, product)
    FROM occurrences JOIN basket_items USING (basket)
    WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product)
            >= (SELECT greatest(5, ceil(baskets / 2000)) FROM overall)
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (SELECT baskets FROM overall) AS support
FROM occurrences
WHERE len(products) > 1
GROUP BY products
