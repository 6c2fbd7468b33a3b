SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY total_amount DESC NULLS LAST, order_id))::INT AS place,
       region, order_id, order_date, total_amount
FROM crm_customers
JOIN erp_orders USING (customer_id)
QUALIFY place <= 3
