SELECT avg(quantity_on_hand) FILTER (warehouse_location = 'DOCK-A') AS dock_a,
       avg(quantity_on_hand) FILTER (warehouse_location = 'DOCK-B') AS dock_b,
       avg(quantity_on_hand) FILTER (warehouse_location = 'HILL-1') AS hill_1
FROM inventory_snapshots
GROUP BY product_id, snapshot_date, reorder_point
