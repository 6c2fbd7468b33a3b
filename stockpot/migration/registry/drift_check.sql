WITH watched AS (
    SELECT project_key, asset_id, snapshot_id, state, source_columns,
           to_json((source_type, connection_name, dialect, storage_hint, payload, list_sort(map_entries(params)),
                    source_columns, partition_columns, row_count, size_bytes, inputs, outputs, steps, trigger_types))
               AS metadata
    FROM registry_assets
    WHERE project_key IN (SELECT project_key FROM registry_assets WHERE snapshot_id = 'baseline')
),
assets AS (
    SELECT project_key, asset_id, b.state AS old_state, c.state AS new_state, b.metadata <> c.metadata AS edited
    FROM (FROM watched WHERE snapshot_id = 'baseline') b
    FULL JOIN (FROM watched WHERE snapshot_id = 'current') c USING (project_key, asset_id)
),
entries AS (
    SELECT DISTINCT ON (project_key, asset_id, snapshot_id, entry.name) project_key, asset_id, snapshot_id, entry.name,
           coalesce(entry.type, 'unknown') AS type, coalesce(entry.nullable, true)::VARCHAR AS nullable
    FROM (SELECT *, unnest(source_columns) AS entry, generate_subscripts(source_columns, 1) AS place FROM watched)
    SEMI JOIN (FROM assets WHERE edited IS NOT NULL) USING (project_key, asset_id)
    WHERE entry.name IS NOT NULL
    ORDER BY place DESC
),
columns AS (
    SELECT project_key, asset_id, name, b.type AS old_type, c.type AS new_type, b.nullable AS old_nullable,
           c.nullable AS new_nullable
    FROM (FROM entries WHERE snapshot_id = 'baseline') b
    FULL JOIN (FROM entries WHERE snapshot_id = 'current') c USING (project_key, asset_id, name)
)
SELECT project_key, asset_id, 'asset_added' AS drift_type, NULL AS column_name, 'info' AS severity,
       NULL AS old_value, NULL AS new_value
FROM assets WHERE old_state IS NULL
UNION ALL SELECT project_key, asset_id, 'asset_removed', NULL, 'warning', NULL, NULL FROM assets WHERE new_state IS NULL
UNION ALL SELECT project_key, asset_id, 'state_changed', NULL, 'info', old_state, new_state
FROM assets WHERE old_state <> new_state
UNION ALL SELECT project_key, asset_id, 'metadata_changed', NULL, 'info', NULL, NULL FROM assets WHERE edited
UNION ALL SELECT project_key, asset_id, 'column_added', name, 'info', NULL, NULL FROM columns WHERE old_type IS NULL
UNION ALL SELECT project_key, asset_id, 'column_removed', name, 'breaking', NULL, NULL
FROM columns WHERE new_type IS NULL
UNION ALL SELECT project_key, asset_id, 'column_type_changed', name, 'breaking', old_type, new_type
FROM columns WHERE old_type <> new_type
UNION ALL SELECT project_key, asset_id, 'column_nullable_changed', name, 'warning', old_nullable, new_nullable
FROM columns WHERE old_nullable <> new_nullable
