WITH sides AS (
    SELECT coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS month, is_source, total_amount, customer_id
    FROM (SELECT *, true AS is_source FROM erp_orders UNION ALL SELECT *, false FROM migrated_orders)
),
totals AS (
    SELECT coalesce(month, 'all') AS period,
           count(*) FILTER (is_source) AS source_rows,
           count(*) FILTER (NOT is_source) AS target_rows,
           coalesce(sum(total_amount) FILTER (is_source), 0) AS source_amount,
           coalesce(sum(total_amount) FILTER (NOT is_source), 0) AS target_amount,
           count(DISTINCT customer_id) FILTER (is_source) AS source_customers,
           count(DISTINCT customer_id) FILTER (NOT is_source) AS target_customers
    FROM sides
    GROUP BY ROLLUP (month)
)
SELECT *,
       CASE WHEN source_rows = target_rows THEN 'info' WHEN 50 * abs(source_rows - target_rows) <= source_rows
            THEN 'warning' ELSE 'error' END AS severity,
       source_amount = target_amount AND source_customers = target_customers AS totals_match
FROM totals
