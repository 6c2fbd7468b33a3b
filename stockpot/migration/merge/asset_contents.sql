-- uses: current_assets
SELECT workspace, project_key, asset_id, asset_type, lower(asset_name) AS name,
       to_json(coalesce(source_columns, []))::VARCHAR AS column_list, coalesce(payload, '') AS code,
       list_distinct(regexp_extract_all(lower(asset_name), '(?s).')) AS letters
FROM current_assets
