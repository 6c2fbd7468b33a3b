-- uses: current_assets
SELECT project_key,
       CASE grouping(state, asset_type) WHEN 1 THEN 'state' WHEN 2 THEN 'type' ELSE 'total' END AS dimension,
       coalesce(state, asset_type, 'all') AS dimension_value, count(*) AS asset_count,
       sum(len(errors))::BIGINT AS error_count, sum(len(review_flags))::BIGINT AS flag_count
FROM current_assets
GROUP BY GROUPING SETS ((project_key), (project_key, state), (project_key, asset_type))
