-- uses: current_assets, sql_complexity_scores, python_plugin_scores, project_structure_scores
WITH categories AS (
    SELECT project_key, category, score, round(score, 6) AS settled,
           CASE category WHEN 'sql_complexity' THEN 0.25 WHEN 'python_sdk_usage' THEN 0.2 WHEN 'scenarios' THEN 0.05
                ELSE 0.1 END AS weight
    FROM (
        SELECT s.*, sql_complexity, python_sdk_usage, custom_plugins
        FROM project_structure_scores s
        JOIN sql_complexity_scores USING (project_key)
        JOIN python_plugin_scores USING (project_key)
    )
    UNPIVOT (score FOR category IN (COLUMNS(* EXCLUDE (project_key))))
),
graded AS (
    SELECT project_key, sum(score * weight) AS overall_score,
           coalesce(list(category || CASE WHEN settled < 40 THEN ':critical' WHEN settled < 60 THEN ':high'
                                          ELSE ':medium' END ORDER BY category) FILTER (settled < 75), []) AS risks
    FROM categories
    GROUP BY project_key
),
placed AS (
    SELECT *, 1 + len([lowest FOR lowest IN [90, 75, 60, 40] IF round(overall_score, 6) < lowest]) AS place FROM graded
)
SELECT project_key, (SELECT count(*) FROM current_assets a WHERE a.project_key = placed.project_key) AS total_assets,
       overall_score, ['A', 'B', 'C', 'D', 'F'][place] AS grade, risks,
       ['full_auto', 'full_auto', 'guided', 'hybrid', 'manual_review'][place] AS strategy,
       [20, 20, 10, 5, 3][place] AS batch_size, [4, 4, 2, 1, 1][place] AS parallelism
FROM placed
