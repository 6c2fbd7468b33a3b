-- uses: current_assets
WITH connections AS (
    SELECT *, lower(source_type) AS kind, coalesce(params['host'], '<HOST>') AS host,
           coalesce(params['port'], '<PORT>') AS port, coalesce(params['database'], '<DATABASE>') AS db,
           coalesce(params['account'], '<STORAGE_ACCOUNT>') AS account,
           coalesce(params['container'], '<CONTAINER>') AS container
    FROM current_assets
    WHERE asset_type = 'connection'
)
SELECT project_key, asset_id,
       CASE WHEN kind IN ('oracle', 'postgresql', 'sqlserver', 'mysql') THEN 'database'
            WHEN kind IN ('s3', 'azure_blob', 'azure_datalake') THEN 'cloud_storage' WHEN kind = 'hdfs' THEN 'hadoop'
            WHEN kind IN ('bigquery', 'snowflake') THEN 'cloud_database' WHEN kind = 'filesystem' THEN 'local'
            WHEN kind = 'ftp' THEN 'remote' END AS category,
       category IS NOT NULL AS supported,
       CASE WHEN kind = 'oracle' THEN format('Data Source={}:{}/{};', host, port, db)
            WHEN kind = 'postgresql' THEN format('Host={};Port={};Database={};', host, port, db)
            WHEN kind = 'mysql' THEN format('Server={};Port={};Database={};', host, port, db)
            WHEN kind = 'sqlserver' THEN format('Server={},{};Database={};', host, port, db)
            WHEN kind = 's3' THEN coalesce(params['bucket'], '<S3_BUCKET>')
            WHEN category = 'cloud_storage' THEN format('https://{}.dfs.core.windows.net/{}', account, container)
       END AS address,
       CASE category WHEN 'cloud_storage' THEN coalesce(params['path'], '/') END AS sub_path
FROM connections
