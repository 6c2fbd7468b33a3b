SELECT customer_id,
       string_agg(DISTINCT product_category, ', ' ORDER BY product_category) AS categories,
       string_agg(product_category, ', ' ORDER BY order_date NULLS LAST, order_id) AS category_history
FROM erp_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
