SELECT order_id, customer_id, order_date, total_amount, status, product_category, updated_at, merge_action
FROM (
    SELECT s.*,
           CASE WHEN t.order_id IS NULL THEN 'insert' WHEN s IS DISTINCT FROM t THEN 'update' ELSE 'unchanged' END
               AS merge_action
    FROM erp_orders s
    LEFT JOIN migrated_orders t ON s.order_id = t.order_id
    UNION ALL
    SELECT *, 'unchanged' FROM migrated_orders ANTI JOIN erp_orders USING (order_id)
)
