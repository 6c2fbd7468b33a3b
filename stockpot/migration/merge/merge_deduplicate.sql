-- uses: current_assets, merge_overlaps
WITH involved AS (
    SELECT *,
           (SELECT count(*) FROM merge_overlaps WHERE project_a = project_key AND asset_a = asset_id) AS as_earlier,
           (SELECT count(*) FROM merge_overlaps WHERE project_b = project_key AND asset_b = asset_id) AS as_later
    FROM current_assets
)
SELECT conflict_policy, project_key, asset_id, workspace, asset_type, project_key || '__' || asset_name AS merged_name,
       as_earlier + as_later AS overlap_count, conflict_policy = 'manual' AND overlap_count > 0 AS needs_review
FROM (SELECT *, unnest(['keep_first', 'keep_latest', 'rename', 'manual']) AS conflict_policy FROM involved)
WHERE CASE conflict_policy WHEN 'keep_first' THEN as_later = 0 WHEN 'keep_latest' THEN as_earlier = 0 ELSE true END
