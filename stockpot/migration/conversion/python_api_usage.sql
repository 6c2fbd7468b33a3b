-- uses: current_assets
WITH recipes AS (
    SELECT project_key, asset_id, regexp_replace(payload, '\s+', ' ', 'g') AS code
    FROM current_assets
    WHERE asset_type = 'recipe.python'
),
sought AS (
    SELECT *, 'platform' AS marker_group, unnest([
        'sdk.Dataset(', 'sdk.Folder(', 'sdk.get_custom_variables(', 'sdk.SQLExecutor2(', 'sdk.Model(',
        'sdk.api_client(', 'sdk.customrecipe.', 'sdk.default_project_key('
    ]) AS marker FROM recipes
    UNION ALL
    SELECT *, 'frame', unnest([
        'pd.read_csv(', 'pd.read_parquet(', 'pd.read_json(', 'pd.merge(', '.to_csv(', '.to_parquet(', '.groupby(',
        '.drop_duplicates(', 'import pandas'
    ]) FROM recipes
    UNION ALL
    SELECT *, 'review', unnest([
        'sdk.api_client', 'sdk.customrecipe', 'sdk.Model', 'rpy2', 'sklearn', 'tensorflow', 'torch'
    ]) FROM recipes
)
SELECT project_key, asset_id, marker, marker_group, (len(string_split(code, marker)) - 1)::INT AS hits
FROM sought
WHERE hits > 0
