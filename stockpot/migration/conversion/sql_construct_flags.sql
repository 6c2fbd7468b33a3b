-- uses: current_assets, sql_dialect_detection
WITH recipes AS (
    -- DuckDB's word characters are those of ASCII, so every other letter or digit becomes one of them first.
    SELECT project_key, asset_id, source_dialect,
           regexp_replace(payload, '[^\PL\x00-\x7f]|[^\PN\x00-\x7f]', '_', 'g') AS code
    FROM current_assets
    JOIN sql_dialect_detection USING (project_key, asset_id)
    WHERE detected_by <> 'recipe_type'
),
sought AS (
    SELECT *, unnest(map_entries(CASE source_dialect
        WHEN 'oracle' THEN MAP {
            'outer_join': '\(\+\)', 'connect_by': '\bCONNECT\s+BY\b', 'merge': '\bMERGE\s+INTO\b',
            'rowid': '\bROWID\b', 'plsql_block': '\b(BEGIN|DECLARE|EXCEPTION)\b', 'dbms_package': '\bDBMS_\w+',
            'database_link': '@\w+', 'materialized_view': '\bMATERIALIZED\s+VIEW\b', 'hint': '/\*\+\s*\w+'
        }
        WHEN 'postgres' THEN MAP {
            'interval': '\bINTERVAL\s+''[^'']*''', 'on_conflict': '\bON\s+CONFLICT\b',
            'generate_series': '\bGENERATE_SERIES\s*\(\s*\d+(\s*,\s*\d+){1,2}\s*\)',
            'json_operator': '->>|->|#>>|@>', 'array': '\bARRAY\s*\[',
            'plpgsql': '\b(DO\s*\$\$|CREATE\s+(OR\s+REPLACE\s+)?FUNCTION\b)',
            'extension': '\b(pg_trgm|hstore|ltree|citext|pgcrypto|postgis|uuid-ossp)\b', 'lateral': '\bLATERAL\b'
        }
    END)) AS entry
    FROM recipes
)
SELECT project_key, asset_id, source_dialect, entry.key AS construct,
       len(regexp_extract_all(code, '(?i)' || entry.value))::INT AS hits
FROM sought
WHERE hits > 0
