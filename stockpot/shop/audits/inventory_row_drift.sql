WITH stock AS (
    SELECT DISTINCT ON (snapshot_date, product_id, warehouse_location) *,
           dense_rank() OVER (ORDER BY snapshot_date) AS version
    FROM inventory_snapshots
    WHERE snapshot_date IS NOT NULL
    ORDER BY quantity_on_hand DESC NULLS LAST, reorder_point DESC NULLS LAST
)
SELECT versions.snapshot_date, coalesce(later.product_id, earlier.product_id) AS product_id,
       coalesce(later.warehouse_location, earlier.warehouse_location) AS warehouse_location,
       CASE WHEN earlier.version IS NULL THEN 'inserted' WHEN later.version IS NULL THEN 'deleted'
            WHEN earlier.quantity_on_hand IS DISTINCT FROM later.quantity_on_hand
              OR earlier.reorder_point IS DISTINCT FROM later.reorder_point THEN 'updated' END AS change_type,
       earlier.quantity_on_hand AS old_quantity, later.quantity_on_hand AS new_quantity,
       earlier.reorder_point AS old_reorder_point, later.reorder_point AS new_reorder_point
FROM stock earlier
FULL JOIN stock later
       ON later.version = earlier.version + 1 AND later.product_id IS NOT DISTINCT FROM earlier.product_id
      AND later.warehouse_location IS NOT DISTINCT FROM earlier.warehouse_location
JOIN (SELECT DISTINCT version, snapshot_date FROM stock WHERE version > 1) versions
  ON versions.version = coalesce(later.version, earlier.version + 1)
WHERE change_type IS NOT NULL
