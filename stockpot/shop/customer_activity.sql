SELECT c.*, count(o.order_id) AS total_orders, coalesce(sum(o.total_amount), 0) AS lifetime_revenue,
       max(o.product_category) AS product_categories
FROM crm_customers c
LEFT JOIN erp_orders o ON o.customer_id = c.customer_id AND o.order_date >= DATE '2024-01-01'
WHERE c.status <> 'D'
GROUP BY ALL
