SELECT country, year(order_date)::INTEGER AS order_year,
       count(*) AS lines,
       avg(lead_time) AS mean_days,
       list(lead_time ORDER BY lead_time)[(count(*) + 1) // 2] AS median_days,
       list(lead_time ORDER BY lead_time)[(9 * count(*) + 9) // 10] AS p90_days,
       max(lead_time) AS max_days,
       count(*) FILTER (shipping_date > due_date) AS shipped_after_due
FROM (SELECT *, (shipping_date - order_date)::INTEGER AS lead_time FROM star_lines)
WHERE lead_time >= 0
GROUP BY 1, 2
