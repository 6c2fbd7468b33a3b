SELECT order_id,
       CASE WHEN is_returned THEN 'returned' WHEN status = 'CANCELLED' THEN 'cancelled'
            WHEN total_amount >= 500 THEN 'large' ELSE 'rest' END AS output_name,
       status, total_amount, is_returned
FROM erp_orders
