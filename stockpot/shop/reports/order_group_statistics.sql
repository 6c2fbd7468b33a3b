SELECT CASE grouping(payment_method) WHEN 0 THEN 'group' ELSE 'all' END AS scope, payment_method,
       count(*) AS order_count, count(total_amount) AS amount_count, count(DISTINCT customer_id) AS customers,
       median(total_amount::DOUBLE) AS amount_median, var_samp(total_amount) AS amount_variance,
       stddev_samp(total_amount) AS amount_stddev,
       first(status ORDER BY order_date NULLS FIRST, order_id) AS first_status,
       last(status ORDER BY order_date NULLS FIRST, order_id) AS last_status
FROM erp_orders
GROUP BY ROLLUP (payment_method)
