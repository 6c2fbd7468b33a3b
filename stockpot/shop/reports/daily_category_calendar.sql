WITH dated AS (SELECT * FROM erp_orders WHERE order_date IS NOT NULL),
days AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM dated),
calendar AS (SELECT unnest((SELECT list(day) FROM days)) AS day, product_category FROM dated GROUP BY product_category)
SELECT day AS order_date, calendar.product_category, count(order_id) AS order_count,
       coalesce(sum(total_amount), 0) AS revenue
FROM calendar
LEFT JOIN dated ON dated.order_date = day AND dated.product_category IS NOT DISTINCT FROM calendar.product_category
GROUP BY day, calendar.product_category
