WITH sales AS (
    SELECT product_id, count(*) AS orders, sum(quantity)::BIGINT AS units,
           list_sort(list((quantity::HUGEINT * unit_price * 100)::HUGEINT) FILTER (quantity + unit_price IS NOT NULL))
               AS cents
    FROM order_items
    WHERE order_date >= TIMESTAMP '2024-10-03'
    GROUP BY product_id
),
figures AS (
    SELECT *, list_sum(cents) AS total, len(cents) AS n, cents[(n + 1) // 2] + cents[n // 2 + 1] AS middle_two
    FROM sales
),
stock AS (
    SELECT DISTINCT ON (product_id) *
    FROM inventory_snapshots
    ORDER BY product_id, snapshot_date DESC NULLS LAST, warehouse_location NULLS LAST, quantity_on_hand NULLS LAST,
             reorder_point NULLS LAST
)
SELECT product_id, product_name, category, subcategory, brand, unit_cost,
       coalesce(orders, 0) AS orders_90d,
       coalesce(units, 0) AS units_sold_90d,
       coalesce(total, 0)::DECIMAL(22) * 0.01 AS revenue_90d,
       coalesce(sign(total) * ((2 * abs(total) + n) // (2 * n)), 0)::DECIMAL(22) * 0.01 AS avg_order_value,
       coalesce(sign(middle_two) * ((abs(middle_two) + 1) // 2), 0)::DECIMAL(22) * 0.01 AS median_order_value,
       coalesce(quantity_on_hand, 0) AS current_stock,
       coalesce(stock.reorder_point, 0) AS reorder_point,
       warehouse_location,
       CASE WHEN quantity_on_hand <= stock.reorder_point THEN 'REORDER'
            WHEN quantity_on_hand <= 2 * stock.reorder_point::BIGINT THEN 'LOW' ELSE 'OK' END AS stock_status,
       list_append(coalesce(tags, []), 'computed') AS enriched_tags
FROM products_catalog
LEFT JOIN figures USING (product_id)
LEFT JOIN stock USING (product_id)
WHERE is_active AND product_name ILIKE '%widget%' OR category ILIKE '%electronics%'
