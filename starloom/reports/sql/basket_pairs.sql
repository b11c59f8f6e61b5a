WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM basket_items)
SELECT *, baskets_both / baskets_a AS confidence,
       baskets_both * (SELECT count(DISTINCT basket) FROM basket_items) / (baskets_a * baskets_b)
           AS lift
FROM (SELECT a.product AS product_a, b.product AS product_b, count(*) AS baskets_both,
             a.baskets AS baskets_a, b.baskets AS baskets_b
      FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.product < b.product
      GROUP BY ALL)
WHERE baskets_both >= 3
