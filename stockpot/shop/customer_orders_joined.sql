SELECT customer_id, first_name, last_name, email, region, order_id, order_date, total_amount, product_category
FROM crm_customers
LEFT JOIN erp_orders USING (customer_id)
