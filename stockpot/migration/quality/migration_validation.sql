-- uses: current_assets
WITH checked AS (FROM current_assets WHERE state IN ('converted', 'deployed', 'validated')),
comparable AS (FROM checked WHERE len(source_columns) > 0 AND len(target_columns) > 0),
declared AS (
    SELECT project_key, asset_id, lower(entry.name) AS name, arg_max(lower(coalesce(entry.type, '')), place) AS type
    FROM (SELECT *, unnest(source_columns) AS entry, generate_subscripts(source_columns, 1) AS place FROM comparable)
    WHERE name IS NOT NULL
    GROUP BY ALL
),
found AS (
    SELECT project_key, asset_id, lower(entry.name) AS name, arg_max(lower(coalesce(entry.type, '')), place) AS type
    FROM (SELECT *, unnest(target_columns) AS entry, generate_subscripts(target_columns, 1) AS place FROM comparable)
    WHERE name IS NOT NULL
    GROUP BY ALL
),
differences AS (
    SELECT project_key, asset_id, 'schema' AS category,
           CASE WHEN found.type IS NULL THEN 'missing_column' WHEN declared.type IS NULL THEN 'extra_column'
                WHEN declared.type <> found.type AND '' NOT IN (declared.type, found.type) THEN 'type_mismatch'
           END AS finding,
           CASE WHEN found.type IS NULL THEN 'error' ELSE 'warning' END AS severity, name AS subject
    FROM declared
    FULL JOIN found USING (project_key, asset_id, name)
    WHERE finding IS NOT NULL
),
findings AS (
    FROM differences
    UNION ALL SELECT project_key, asset_id, 'schema', 'schema_matches', 'info', NULL
    FROM comparable ANTI JOIN differences USING (project_key, asset_id)
    UNION ALL SELECT project_key, asset_id, 'completeness', 'rows_match', 'info', NULL
    FROM checked WHERE row_count = target_row_count
    UNION ALL SELECT project_key, asset_id, 'completeness', 'rows_differ', 'error', NULL
    FROM checked WHERE row_count <> target_row_count
    UNION ALL SELECT project_key, asset_id, 'completeness', 'no_target', 'error', NULL
    FROM checked WHERE target_type IS NULL
    UNION ALL SELECT project_key, asset_id, 'review_flag', 'flagged', 'warning', unnest(review_flags) FROM checked
)
SELECT *, bool_and(severity <> 'error') OVER (PARTITION BY project_key, asset_id) AS asset_passed FROM findings
