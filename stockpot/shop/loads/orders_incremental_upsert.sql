WITH delta AS (
    SELECT *
    FROM erp_orders
    WHERE updated_at >= (SELECT max(updated_at) FROM migrated_orders)
       OR (SELECT max(updated_at) FROM migrated_orders) IS NULL
)
SELECT order_id, customer_id, status, total_amount, updated_at, from_delta, max(updated_at) OVER () AS new_watermark
FROM (
    SELECT *, true AS from_delta FROM delta
    UNION ALL
    SELECT *, false FROM migrated_orders ANTI JOIN delta USING (order_id)
)
