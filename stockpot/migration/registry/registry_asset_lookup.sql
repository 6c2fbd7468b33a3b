-- uses: current_assets
SELECT project_key, asset_id, asset_name, len(errors)::INT AS error_count, len(review_flags)::INT AS flag_count,
       [entry FOR entry IN dependencies IF states[entry] IS NOT NULL] AS dependency_ids,
       [states[entry] FOR entry IN dependencies IF states[entry] IS NOT NULL] AS dependency_states
FROM current_assets
JOIN (SELECT project_key, map_from_entries(list((asset_id, state))) AS states FROM current_assets GROUP BY ALL)
USING (project_key)
WHERE asset_type = 'recipe.sql' AND state = 'converted'
