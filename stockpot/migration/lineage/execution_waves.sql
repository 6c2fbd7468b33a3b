-- uses: current_assets, lineage_edges, lineage_paths
WITH RECURSIVE stuck AS (
    SELECT DISTINCT project_key, target_id AS asset_id
    FROM lineage_paths
    SEMI JOIN (FROM lineage_paths WHERE source_id = target_id) USING (project_key, source_id)
),
walks AS (
    SELECT project_key, asset_id, 1 AS steps FROM current_assets ANTI JOIN stuck USING (project_key, asset_id)
    UNION
    SELECT e.project_key, e.target_id, steps + 1
    FROM walks w
    JOIN lineage_edges e ON e.project_key = w.project_key AND e.source_id = w.asset_id
    ANTI JOIN stuck s ON s.project_key = e.project_key AND s.asset_id = e.target_id
)
SELECT project_key, asset_id, coalesce(longest, max(longest) OVER (PARTITION BY project_key) + 1, 1) AS wave,
       longest IS NULL AS blocked
FROM current_assets
LEFT JOIN (SELECT project_key, asset_id, max(steps) AS longest FROM walks GROUP BY ALL) USING (project_key, asset_id)
