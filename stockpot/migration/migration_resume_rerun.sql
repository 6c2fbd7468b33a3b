-- uses: current_assets
WITH stages AS (
    SELECT project_key, unnest(['connections', 'datasets', 'sql', 'python', 'visual', 'flows']) AS stage
    FROM current_assets
    GROUP BY project_key
),
owned AS (
    SELECT *,
           CASE asset_type WHEN 'connection' THEN 'connections' WHEN 'dataset' THEN 'datasets'
                WHEN 'recipe.sql' THEN 'sql' WHEN 'recipe.python' THEN 'python' WHEN 'recipe.visual' THEN 'visual'
                WHEN 'flow' THEN 'flows' WHEN 'scenario' THEN 'flows' END AS stage,
           stage IN ('sql', 'flows') AND state <> 'discovered' AS is_reset
    FROM current_assets
)
SELECT project_key, stage, count(asset_id) AS asset_count, count(*) FILTER (state = 'discovered') AS pending_count,
       count(*) FILTER (is_reset) AS reset_count,
       coalesce(sum(len(errors)) FILTER (is_reset), 0)::BIGINT AS errors_cleared,
       CASE WHEN stage IN ('sql', 'flows') OR pending_count > 0 THEN 'run' ELSE 'skip' END AS decision
FROM stages
LEFT JOIN owned USING (project_key, stage)
GROUP BY project_key, stage
