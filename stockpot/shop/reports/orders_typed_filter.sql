SELECT order_id, order_date, ship_date, total_amount, status, product_category, payment_method
FROM erp_orders
WHERE order_date >= DATE '2023-07-01' AND order_date < DATE '2024-10-01'
  AND total_amount > 9.5 AND total_amount <= 2000
  AND NOT is_returned AND ship_date <> DATE '2024-01-02' AND status IN ('DELIVERED', 'OPEN')
  AND payment_method LIKE '_a%' AND product_category ILIKE '%O%'
