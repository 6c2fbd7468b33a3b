WITH sales AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, product_id, sum(quantity)::BIGINT AS total_qty,
           sum(quantity::BIGINT * unit_price) AS total_revenue, count(DISTINCT customer_id) AS unique_customers
    FROM order_items
    WHERE order_date >= TIMESTAMP '2024-01-01'
    GROUP BY ALL
),
stock AS (
    SELECT product_id, sum(quantity_on_hand) AS units, count(quantity_on_hand)::HUGEINT AS n,
           min(quantity_on_hand) AS low
    FROM inventory_snapshots
    WHERE snapshot_date >= DATE '2024-01-01' AND quantity_on_hand IS NOT NULL
    GROUP BY ALL
)
SELECT sales.*,
       coalesce(sign(units) * ((200 * abs(units) + n) // (2 * n)), 0)::DECIMAL(12) * 0.01 AS avg_stock,
       coalesce(low, 0) AS min_stock,
       CASE WHEN units > 0 THEN sign(total_qty) * ((200 * abs(total_qty) * n + units) // (2 * units))
       END::DECIMAL(22) * 0.01 AS stock_turnover_ratio
FROM sales
LEFT JOIN stock USING (product_id)
