SELECT customer_id, region, count(*) AS order_count, sum(total_amount) AS revenue, max(order_date) AS last_order_date
FROM crm_customers
JOIN erp_orders USING (customer_id)
WHERE order_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'
GROUP BY ALL
