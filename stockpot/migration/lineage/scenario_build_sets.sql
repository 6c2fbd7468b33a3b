-- uses: current_assets
WITH RECURSIVE recipes AS (
    SELECT project_key, asset_id, inputs, outputs, count(*) OVER (PARTITION BY project_key) AS longest_route
    FROM current_assets
    WHERE asset_type IN ('recipe.sql', 'recipe.python', 'recipe.visual')
),
feeds AS MATERIALIZED (
    SELECT a.project_key, a.asset_id AS reader, b.asset_id AS writer, a.longest_route
    FROM recipes a
    JOIN recipes b ON b.project_key = a.project_key AND list_has_any(b.outputs, a.inputs)
),
needed AS (
    SELECT s.project_key, s.asset_id AS scenario_id, r.asset_id AS recipe_id, 1 AS distance, step.job_type
    FROM (SELECT project_key, asset_id, unnest(steps) AS step FROM current_assets WHERE asset_type = 'scenario') s
    JOIN recipes r ON r.project_key = s.project_key AND list_contains(r.outputs, step.item)
    WHERE step.type = 'build_flowitem'
    UNION
    SELECT n.project_key, scenario_id, writer, distance + 1, job_type
    FROM needed n
    JOIN feeds f ON f.project_key = n.project_key AND reader = recipe_id
    WHERE job_type = 'RECURSIVE_BUILD' AND distance < longest_route
)
SELECT project_key, scenario_id, recipe_id, min(distance) AS distance FROM needed GROUP BY ALL
