WITH routes(kind, route, manual_steps, required_secrets) AS (VALUES
    ('oracle', 'OnPremisesDataGateway', 4, ['username', 'password']),
    ('postgresql', 'OnPremisesDataGateway', 4, ['username', 'password']),
    ('mysql', 'OnPremisesDataGateway', 4, ['username', 'password']),
    ('sqlserver', 'DirectConnection', 2, ['username', 'password']),
    ('s3', 'Shortcut_S3', 3, ['aws_access_key_id', 'aws_secret_access_key']),
    ('azure_blob', 'Shortcut_ADLS', 3, []),
    ('azure_datalake', 'Shortcut_ADLS', 3, []),
    ('hdfs', 'FileCopy', 3, ['username', 'password']),
    ('bigquery', 'CopyActivity', 4, ['service_account_json']),
    ('snowflake', 'CopyActivity', 4, ['username', 'password', 'account']),
    ('ftp', 'CopyActivity', 4, ['username', 'password']),
    ('filesystem', 'Lakehouse_Files', 2, ['username', 'password'])
), checked AS (
    SELECT *, [lower(coalesce(entry.name, 'unknown')) FOR entry IN coalesce(source_columns, [])] AS names
    FROM registry_assets LEFT JOIN routes ON asset_type = 'connection' AND kind = lower(source_type)
    WHERE snapshot_id = 'current' AND asset_type IN ('connection', 'dataset')
      AND state IN ('converted', 'deployed', 'validated')
)
SELECT project_key, asset_id, route, manual_steps, required_secrets,
       CASE
           WHEN target_type IS NULL THEN ['not_found']
           WHEN asset_type = 'connection' THEN [if(route IS NULL, 'no_route', 'manual_steps')]
           ELSE if(len(names) = 0 OR list_unique(names) < len(names), ['invalid_definition'], [])
               || if(len(names) > 0 AND len(names) <> len(target_columns), ['column_count'], [])
       END AS findings,
       CASE WHEN len(findings) = 0 THEN 'info' WHEN findings = ['manual_steps'] THEN 'warning' ELSE 'error' END
           AS severity
FROM checked
