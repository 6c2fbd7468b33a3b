-- uses: current_assets
WITH entries AS (
    SELECT project_key, asset_id, generate_subscripts(source_columns, 1)::INT AS ordinal,
           unnest(source_columns) AS entry
    FROM current_assets
    WHERE asset_type = 'dataset'
),
parts AS (
    SELECT *, lower(trim(coalesce(entry.type, 'string'))) AS declared, trim(split_part(declared, '(', 1)) AS base,
           regexp_extract(declared, '(?s)\(.*') AS suffix,
           base IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'date') AS keeps_name
    FROM entries
)
SELECT project_key, asset_id, ordinal, entry.name AS column_name,
       CASE WHEN keeps_name OR base IN ('double', 'boolean', 'timestamp', 'binary') THEN upper(base)
            WHEN base = 'decimal' THEN 'DECIMAL' || suffix WHEN base = 'array' THEN 'ARRAY<STRING>'
            WHEN base = 'map' THEN 'MAP<STRING,STRING>' ELSE 'STRING' END AS lakehouse_type,
       CASE WHEN keeps_name THEN upper(base) WHEN base = 'decimal' THEN 'DECIMAL' || suffix
            WHEN base = 'double' THEN 'FLOAT' WHEN base = 'boolean' THEN 'BIT' WHEN base = 'timestamp' THEN 'DATETIME2'
            WHEN base = 'binary' THEN 'VARBINARY(MAX)' WHEN base = 'string' AND suffix <> '' THEN 'NVARCHAR' || suffix
            WHEN base = 'string' AND entry.max_length <> 0 THEN 'NVARCHAR(' || entry.max_length || ')'
            ELSE 'NVARCHAR(MAX)' END AS warehouse_type,
       entry.nullable IS false AS not_null
FROM parts
