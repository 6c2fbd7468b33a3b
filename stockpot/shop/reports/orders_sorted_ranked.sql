SELECT order_id, order_date, total_amount,
       row_number() OVER (ORDER BY total_amount DESC NULLS LAST, order_date NULLS LAST, order_id) AS row_no,
       rank() OVER (ORDER BY total_amount DESC NULLS LAST) AS amount_rank
FROM erp_orders
