WITH copies AS (SELECT order_id, count(*) AS n, first(m) AS t FROM migrated_orders m GROUP BY order_id),
compared AS (
    SELECT coalesce(s.order_id, copies.order_id) AS order_id, s.order_id IS NOT NULL AS in_source,
           coalesce(n, 0) AS target_rows,
           [test[1] FOR test IN [
               ('customer_id', s.customer_id IS DISTINCT FROM t.customer_id),
               ('order_date', s.order_date IS DISTINCT FROM t.order_date),
               ('ship_date', s.ship_date IS DISTINCT FROM t.ship_date),
               ('total_amount', s.total_amount IS DISTINCT FROM t.total_amount
                    AND coalesce(abs(s.total_amount - t.total_amount) > 0.01, true)),
               ('discount_pct', s.discount_pct IS DISTINCT FROM t.discount_pct
                    AND coalesce(abs(s.discount_pct::DOUBLE - t.discount_pct) > 0.01, true)),
               ('status', s.status IS DISTINCT FROM t.status),
               ('product_category', s.product_category IS DISTINCT FROM t.product_category),
               ('payment_method', s.payment_method IS DISTINCT FROM t.payment_method),
               ('shipping_address_id', s.shipping_address_id IS DISTINCT FROM t.shipping_address_id),
               ('warehouse_id', s.warehouse_id IS DISTINCT FROM t.warehouse_id),
               ('is_returned', s.is_returned IS DISTINCT FROM t.is_returned),
               ('updated_at', s.updated_at IS DISTINCT FROM t.updated_at)
           ] IF test[2] AND s.order_id IS NOT NULL AND n = 1] AS changed_columns
    FROM erp_orders s
    FULL JOIN copies ON s.order_id = copies.order_id
)
SELECT order_id,
       CASE WHEN target_rows = 0 THEN 'missing' WHEN NOT in_source THEN 'extra' WHEN target_rows > 1 THEN 'repeated'
            WHEN len(changed_columns) > 0 THEN 'different' END AS finding,
       target_rows, changed_columns
FROM compared
WHERE finding IS NOT NULL
