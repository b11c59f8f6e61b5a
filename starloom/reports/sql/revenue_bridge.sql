WITH sold AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, upper(rtrim(sls_prd_key, ' ')) AS product,
           coalesce(sum(sls_sales), 0) AS amount, coalesce(sum(sls_quantity), 0) AS units
    FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT * REPLACE ((order_month + INTERVAL 1 YEAR)::DATE AS order_month) FROM sold
), paired AS (
    SELECT order_month, coalesce(sold.amount, 0) AS r, coalesce(earlier.amount, 0) AS r0,
           (product IS NOT NULL AND sold.units > 0) IS TRUE AS sells,
           (product IS NOT NULL AND earlier.units > 0) IS TRUE AS did_sell,
           if(sells AND did_sell, (sold.units - earlier.units) * r0 // nullif(earlier.units, 0), 0) AS volume
    FROM sold FULL JOIN earlier USING (order_month, product)
)
SELECT order_month, sum(r)::BIGINT AS revenue, sum(r0)::BIGINT AS previous_revenue,
       sum(volume)::BIGINT AS volume_effect,
       sum(if(sells AND did_sell, r - r0 - volume, 0))::BIGINT AS price_effect,
       sum(if(sells AND NOT did_sell, r - r0, 0))::BIGINT AS gained_effect,
       sum(if(did_sell AND NOT sells, r - r0, 0))::BIGINT AS lost_effect,
       sum(if(sells OR did_sell, 0, r - r0))::BIGINT AS other_effect
FROM paired
WHERE order_month IN (SELECT order_month FROM sold INTERSECT SELECT order_month FROM earlier)
GROUP BY 1
