SELECT CASE WHEN row_no <= 10 THEN 'top' ELSE 'page' END AS selection, row_no, order_id, customer_id, total_amount
FROM (SELECT *, row_number() OVER (ORDER BY total_amount DESC NULLS LAST, order_id) AS row_no FROM erp_orders)
WHERE row_no <= 10 OR row_no BETWEEN 101 AND 150
