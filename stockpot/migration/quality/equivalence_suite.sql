-- uses: current_assets
WITH datasets AS (FROM current_assets WHERE asset_type = 'dataset'),
declared AS (
    SELECT project_key, asset_id, entry.name, arg_max(upper(coalesce(entry.type, 'UNKNOWN')), place) AS s
    FROM (SELECT *, unnest(source_columns) AS entry, generate_subscripts(source_columns, 1) AS place FROM datasets)
    WHERE entry.name IS NOT NULL
    GROUP BY ALL
),
found AS (
    SELECT project_key, asset_id, entry.name, arg_max(upper(coalesce(entry.type, 'UNKNOWN')), place) AS t
    FROM (SELECT *, unnest(target_columns) AS entry, generate_subscripts(target_columns, 1) AS place FROM datasets)
    WHERE entry.name IS NOT NULL
    GROUP BY ALL
),
counted AS (
    SELECT project_key, asset_id,
           count(s) FILTER (t IS NULL)::INT AS missing_columns,
           count(t) FILTER (s IS NULL)::INT AS extra_columns,
           count(*) FILTER (s <> t AND NOT (
               s = 'NUMBER' AND t IN ('DECIMAL', 'INT', 'BIGINT', 'FLOAT', 'NUMERIC')
               OR s = 'VARCHAR2' AND t IN ('NVARCHAR', 'VARCHAR') OR s = 'CLOB' AND t = 'TEXT'
               OR s = 'DATE' AND t IN ('DATETIME2', 'DATETIME')
               OR s = 'TIMESTAMP' AND t IN ('DATETIME2', 'DATETIMEOFFSET') OR s = 'INTEGER' AND t IN ('INT', 'BIGINT')
               OR s = 'TEXT' AND t = 'VARCHAR(MAX)' OR s = 'BOOLEAN' AND t = 'BIT'
               OR s = 'SERIAL' AND t IN ('INT', 'INT IDENTITY(1,1)')
               OR s = 'BIGSERIAL' AND t IN ('BIGINT', 'BIGINT IDENTITY(1,1)')
               OR s = 'BYTEA' AND t IN ('VARBINARY', 'VARBINARY(MAX)')
               OR s = 'UUID' AND t IN ('UNIQUEIDENTIFIER', 'NVARCHAR(36)')
               OR s IN ('VARCHAR2', 'CLOB', 'TEXT', 'JSON', 'JSONB') AND t = 'NVARCHAR(MAX)'
           ))::INT AS type_mismatches
    FROM datasets
    LEFT JOIN (FROM declared FULL JOIN found USING (project_key, asset_id, name)) USING (project_key, asset_id)
    WHERE target_type IS NOT NULL AND (len(source_columns) > 0 OR len(target_columns) > 0)
    GROUP BY ALL
)
SELECT project_key, asset_id,
       CASE WHEN missing_columns IS NULL THEN 'untestable'
            WHEN missing_columns > 0 OR type_mismatches > 0 OR row_count <> target_row_count THEN 'different'
            ELSE 'equivalent' END AS status,
       missing_columns, extra_columns, type_mismatches,
       100 * avg((status = 'equivalent')::INT) OVER (PARTITION BY project_key) AS pass_rate
FROM datasets
LEFT JOIN counted USING (project_key, asset_id)
