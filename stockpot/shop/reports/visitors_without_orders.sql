SELECT customer_id, email, region
FROM crm_customers c
WHERE EXISTS (SELECT 1 FROM web_sessions WHERE user_id = c.customer_id AND session_date >= DATE '2024-10-01')
  AND NOT EXISTS (SELECT 1 FROM erp_orders o WHERE o.customer_id = c.customer_id AND order_date >= DATE '2024-10-01')
