-- uses: current_assets
WITH penalties AS (
    SELECT project_key,
           30 * avg(coalesce(source_type IN ('split', 'sample'), false)::INT) FILTER (asset_type = 'recipe.visual')
               AS visual_recipes,
           15 * (count(*) FILTER (asset_type = 'dataset') > 50)::INT
           + 15 * (count(*) FILTER (asset_type = 'dataset') > 100)::INT
           + 5 * count(*) FILTER (asset_type = 'dataset' AND row_count > 10000000)
           + 10 * count(*) FILTER (asset_type = 'dataset' AND size_bytes > 1073741824) AS data_volume,
           sum(CASE WHEN source_type IN ('PostgreSQL', 'Oracle', 'SQLSERVER', 'MySQL', 'Azure', 'Snowflake', 'BigQuery')
                    THEN 0
                    WHEN source_type IN ('HDFS', 'S3', 'GCS', 'MongoDB', 'Elasticsearch', 'Cassandra') THEN 10
                    ELSE 20 END) FILTER (asset_type = 'connection') AS connections,
           15 * bool_or(len(a.dependencies) > 10)::INT + 10 * (sum(len(a.dependencies)) > 100)::INT
           + 25 * count(*) FILTER (list_contains(a.dependencies, asset_id)) AS dependencies,
           10 * count(*) FILTER (asset_type = 'scenario' AND len(steps) > 10)
           + 15 * count(*) FILTER (asset_type = 'scenario' AND list_contains(trigger_types, 'custom')) AS scenarios
    FROM current_assets a
    GROUP BY project_key
)
SELECT project_key, greatest(0, 100 - coalesce(COLUMNS(* EXCLUDE (project_key)), 0))::DOUBLE FROM penalties
