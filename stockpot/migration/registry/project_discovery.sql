-- uses: readable_exports
WITH described AS (
    SELECT *, doc ->> '$.name' AS name, doc ->> '$.id' AS id, lower(doc ->> '$.type') AS kind,
           item_kind || '_' || CASE WHEN item_kind IN ('recipe', 'dataset', 'folder') THEN name
                                    WHEN item_kind = 'connection' THEN coalesce(name, id)
                                    WHEN item_kind = 'scenario' THEN id
                                    WHEN item_kind IN ('model', 'dashboard') THEN coalesce(id, name)
                                    WHEN item_kind = 'flow' THEN project_key END AS asset_id,
           CASE WHEN item_kind = 'folder' THEN 'managed_folder'
                WHEN item_kind = 'model' THEN 'saved_model'
                WHEN item_kind <> 'recipe' THEN item_kind
                WHEN kind IN ('sql', 'hive', 'impala') THEN 'recipe.sql'
                WHEN kind IN ('python', 'pyspark', 'r') THEN 'recipe.python'
                WHEN kind IN ('join', 'vstack', 'group', 'window', 'filter', 'sort', 'pivot', 'prepare', 'distinct',
                              'sample', 'topn', 'split') THEN 'recipe.visual' END AS asset_type
    FROM readable_exports
)
SELECT DISTINCT ON (project_key, asset_id) project_key, asset_id, asset_type,
       CASE item_kind WHEN 'flow' THEN project_key || '_flow' ELSE coalesce(name, id) END AS asset_name,
       'discovered' AS state,
       [concat('dataset_', item ->> '$.ref') FOR item IN json_extract(doc, '$.inputs.main.items[*]')
        IF item_kind = 'recipe'] AS dependencies,
       export_id
FROM described
WHERE asset_id IS NOT NULL AND asset_type IS NOT NULL
ORDER BY export_id DESC
