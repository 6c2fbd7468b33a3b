-- uses: current_assets
WITH clues AS (
    SELECT *,
           CASE WHEN lower(dialect) IN (
               'oracle', 'postgresql', 'postgres', 'mysql', 'hive', 'impala', 'sqlserver', 'mssql'
           ) THEN lower(dialect) END AS stated,
           [word FOR word IN ['oracle', 'postgres', 'mysql', 'hive', 'mssql', 'sqlserver']
            IF contains(lower(connection_name), word)][1] AS hinted,
           coalesce(stated, hinted, lower(source_type), '') AS name
    FROM current_assets
    WHERE asset_type = 'recipe.sql'
)
SELECT project_key, asset_id,
       CASE name WHEN 'postgresql' THEN 'postgres' WHEN 'impala' THEN 'hive' WHEN 'sqlserver' THEN 'tsql'
            WHEN 'mssql' THEN 'tsql' ELSE name END AS source_dialect,
       CASE WHEN stated IS NOT NULL THEN 'explicit' WHEN hinted IS NOT NULL THEN 'connection' ELSE 'recipe_type' END
           AS detected_by
FROM clues
