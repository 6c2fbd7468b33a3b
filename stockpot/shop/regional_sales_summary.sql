-- uses: customer_orders_joined
SELECT region, product_category, sum(total_amount) AS total_revenue, avg(total_amount)::DOUBLE AS avg_order_value,
       count(order_id) AS order_count, max(total_amount) AS max_order, min(total_amount) AS min_order
FROM customer_orders_joined
GROUP BY ALL
