-- uses: project_discovery, readable_exports
WITH outcomes AS (
    SELECT d.*, lower(doc ->> '$.type') AS kind, coalesce(doc ->> '$.payload', '') AS code,
           CASE WHEN asset_type = 'recipe.sql' AND regexp_full_match(code, '[\s\pZ]*') THEN 'no_code'
                WHEN asset_type = 'recipe.python' AND code = '' THEN 'no_code'
                WHEN asset_type = 'recipe.visual' AND kind IN ('sample', 'split') THEN 'unsupported_type'
                WHEN asset_type = 'connection' AND coalesce(kind, '') NOT IN (
                    'oracle', 'postgresql', 'sqlserver', 'mysql', 's3', 'azure_blob', 'azure_datalake', 'hdfs',
                    'bigquery', 'snowflake', 'filesystem', 'ftp'
                ) THEN 'unsupported_type' END AS failure,
           CASE asset_type WHEN 'recipe.sql' THEN 'sql_script' WHEN 'recipe.visual' THEN 'sql_script'
                WHEN 'recipe.python' THEN 'notebook' WHEN 'dataset' THEN 'table'
                WHEN 'connection' THEN 'connection_mapping' WHEN 'flow' THEN 'activity_graph'
                WHEN 'scenario' THEN 'trigger' END AS target
    FROM project_discovery d
    JOIN readable_exports USING (export_id)
)
SELECT project_key, asset_id, asset_type,
       CASE WHEN failure IS NOT NULL THEN 'failed' WHEN target IS NULL THEN 'discovered' ELSE 'converted' END AS state,
       CASE WHEN failure IS NULL THEN target END AS target_kind, failure
FROM outcomes
