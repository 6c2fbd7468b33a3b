-- uses: current_assets, lineage_paths
SELECT *, len(downstream_ids) AS total_impacted
FROM (
    SELECT project_key, asset_id,
           ARRAY(SELECT source_id FROM lineage_paths WHERE project_key = a.project_key AND target_id = asset_id
                 ORDER BY 1) AS upstream_ids,
           ARRAY(SELECT target_id FROM lineage_paths WHERE project_key = a.project_key AND source_id = asset_id
                 ORDER BY 1) AS downstream_ids
    FROM current_assets a
    WHERE state IN ('failed', 'deploy_failed', 'validation_failed')
)
