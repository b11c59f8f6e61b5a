SELECT * FROM latest_feed_lines
UNION ALL
SELECT *, NULL
FROM silver_sales AS initial
ANTI JOIN latest_feed_lines AS feed ON upper(feed.sls_ord_num) = upper(initial.sls_ord_num)
