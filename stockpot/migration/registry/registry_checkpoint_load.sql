SELECT project_key, asset_id, snapshot_id AS loaded_from,
       count(*) OVER (PARTITION BY project_key, asset_id) = 2 AS replaced,
       state, target_type, len(errors)::INT AS error_count, len(review_flags)::INT AS flag_count, updated_at
FROM registry_assets
WHERE snapshot_id IN ('baseline', 'current')
QUALIFY snapshot_id = 'current' OR NOT replaced
