-- uses: customer_activity
SELECT customer_id, concat(first_name, ' ', last_name) AS full_name, region, 'Active' AS status_label,
       total_orders, lifetime_revenue
FROM customer_activity
WHERE status = 'A' AND total_orders >= 5 AND lifetime_revenue > 1000
