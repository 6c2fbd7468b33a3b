-- uses: asset_contents
WITH pairs AS (
    SELECT a.workspace, a.project_key AS project_a, a.asset_id AS asset_a, b.project_key AS project_b,
           b.asset_id AS asset_b,
           CASE WHEN a.name = b.name THEN 1
                ELSE len(list_intersect(a.letters, b.letters)) / list_unique(a.letters || b.letters) END AS by_name,
           CASE WHEN a.asset_type = b.asset_type AND a.column_list = b.column_list AND a.code = b.code
                     AND (a.column_list <> '[]' OR a.code <> '') THEN 'exact'
                WHEN a.column_list = b.column_list AND a.column_list <> '[]' THEN 'schema_match'
                WHEN a.asset_type = b.asset_type AND by_name >= 0.85 THEN 'name_match' END AS overlap_type
    FROM asset_contents a
    JOIN asset_contents b ON a.workspace = b.workspace AND a.project_key < b.project_key
)
SELECT * EXCLUDE (by_name),
       CASE overlap_type WHEN 'exact' THEN 1 WHEN 'schema_match' THEN 0.9 ELSE by_name END::DOUBLE AS similarity
FROM pairs
WHERE overlap_type IS NOT NULL
