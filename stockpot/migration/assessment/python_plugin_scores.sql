-- uses: current_assets
WITH penalties AS (
    SELECT *, asset_type = 'recipe.python' AS is_python, regexp_matches(payload, 'import\s+custom_') AS imports_plugin,
           10 * contains(payload, 'sdk.Folder')::INT + 15 * contains(payload, 'sdk.api_client')::INT
           + 20 * (contains(payload, 'sdk.Model') OR contains(payload, 'sdk.saved_model'))::INT
           + 25 * imports_plugin::INT + 15 * contains(payload, 'subprocess')::INT AS penalty
    FROM current_assets
)
SELECT project_key, count(*) FILTER (is_python) AS recipe_count,
       greatest(0, 100 - coalesce(sum(penalty) FILTER (is_python), 0) / greatest(recipe_count, 1)) AS python_sdk_usage,
       count(*) FILTER (starts_with(source_type, 'custom') OR imports_plugin) AS plugin_count,
       greatest(0, 100 - 20 * plugin_count)::DOUBLE AS custom_plugins
FROM penalties
GROUP BY project_key
