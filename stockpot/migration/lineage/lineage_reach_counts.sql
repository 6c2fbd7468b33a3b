-- uses: current_assets, lineage_edges, lineage_paths
SELECT project_key, asset_id,
       (SELECT count(DISTINCT source_id) FROM lineage_edges WHERE project_key = a.project_key AND target_id = asset_id)
           AS direct_upstream,
       (SELECT count(DISTINCT target_id) FROM lineage_edges WHERE project_key = a.project_key AND source_id = asset_id)
           AS direct_downstream,
       (SELECT count(*) FROM lineage_paths WHERE project_key = a.project_key AND target_id = asset_id)
           AS upstream_count,
       (SELECT count(*) FROM lineage_paths WHERE project_key = a.project_key AND source_id = asset_id)
           AS downstream_count
FROM current_assets a
