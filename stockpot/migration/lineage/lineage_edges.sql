-- uses: current_assets
WITH recipes AS (FROM current_assets WHERE asset_type IN ('recipe.sql', 'recipe.python', 'recipe.visual')),
listed AS (
    SELECT project_key, unnest(dependencies) AS source_id, asset_id AS target_id, 'depends_on' AS edge_type
    FROM current_assets
    UNION ALL SELECT project_key, 'dataset_' || unnest(inputs), asset_id, 'data_flow' FROM recipes
    UNION ALL SELECT project_key, asset_id, 'dataset_' || unnest(outputs), 'data_flow' FROM recipes
),
-- Joined in one step, the two ends could be paired by their project alone.
with_source AS MATERIALIZED (
    SELECT listed.*, asset_type AS source_asset_type
    FROM listed
    JOIN current_assets a ON a.project_key = listed.project_key AND a.asset_id = source_id
)
SELECT with_source.*, asset_type AS target_asset_type, count(*) AS mentions
FROM with_source
JOIN current_assets a ON a.project_key = with_source.project_key AND a.asset_id = target_id
GROUP BY ALL
