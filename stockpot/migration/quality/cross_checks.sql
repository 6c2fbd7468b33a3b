-- uses: current_assets
SELECT project_key, asset_id, 'dangling_dependency' AS finding, missing_id
FROM (SELECT project_key, asset_id, unnest(dependencies) AS missing_id FROM current_assets) listed
WHERE missing_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM current_assets a WHERE a.project_key = listed.project_key AND a.asset_id = missing_id)
UNION ALL
SELECT project_key, asset_id, 'recipe_without_target', NULL
FROM current_assets
WHERE asset_type IN ('recipe.sql', 'recipe.python', 'recipe.visual') AND state IN ('converted', 'validated')
  AND target_type IS NULL
UNION ALL
SELECT project_key, asset_id, 'dataset_without_schema', NULL
FROM current_assets
WHERE asset_type = 'dataset' AND state IN ('converted', 'validated')
  AND (target_type IS NULL OR coalesce(len(target_columns), 0) = 0 AND coalesce(target_table, '') = '')
