-- uses: current_assets
WITH placed AS (
    SELECT *,
           CASE WHEN storage_hint IN ('lakehouse', 'warehouse') THEN storage_hint
                WHEN lower(source_type) IN ('sql_table', 'sqlserver', 'oracle', 'postgresql') THEN 'warehouse'
                WHEN lower(connection_name) IN ('oracle', 'postgresql', 'sqlserver', 'mysql') THEN 'warehouse'
                ELSE 'lakehouse' END AS storage,
           CASE WHEN lower(source_type) IN ('oracle', 'postgresql', 'sqlserver', 'mysql') THEN 'relational'
                WHEN row_count > 1000000 THEN 'large'
                WHEN lower(source_type) IN ('csv', 'parquet', 'json', 'filesystem') THEN 'file'
                ELSE 'default' END AS advice_reason
    FROM current_assets
    WHERE asset_type = 'dataset'
)
SELECT project_key, asset_id, storage,
       CASE storage WHEN 'lakehouse' THEN 'Tables/' || asset_name ELSE asset_name END AS target_path,
       CASE storage WHEN 'lakehouse' THEN coalesce(partition_columns, []) ELSE [] END AS partition_by,
       CASE advice_reason WHEN 'relational' THEN 'warehouse' ELSE 'lakehouse' END AS advised_storage, advice_reason
FROM placed
