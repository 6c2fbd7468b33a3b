WITH source AS (SELECT customer_id, order_date, total_amount, product_category FROM erp_orders),
target AS (SELECT customer_id, order_date, total_amount, product_category FROM migrated_orders),
differences AS (
    SELECT *, 'source' AS side, false AS absent FROM (FROM source EXCEPT ALL FROM target)
    UNION ALL SELECT *, 'target', false FROM (FROM target EXCEPT ALL FROM source)
    UNION ALL SELECT *, 'source', true FROM (FROM source EXCEPT FROM target)
    UNION ALL SELECT *, 'target', true FROM (FROM target EXCEPT FROM source)
)
SELECT * EXCLUDE (absent), count(*) FILTER (NOT absent) AS surplus, bool_or(absent) AS absent_in_other
FROM differences
GROUP BY ALL
