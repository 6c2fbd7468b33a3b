-- uses: asset_contents, merge_overlaps
WITH members AS (SELECT DISTINCT workspace, project_key FROM asset_contents),
workspaces AS (
    SELECT workspace, count(*) AS total_assets, count(DISTINCT (asset_type, column_list, code)) AS unique_assets,
           (SELECT count(*) FROM merge_overlaps o WHERE o.workspace = a.workspace) AS overlap_count
    FROM asset_contents a
    GROUP BY workspace
)
SELECT workspace, a.project_key AS project_a, b.project_key AS project_b,
       (
           SELECT count(*)
           FROM merge_overlaps o
           WHERE o.workspace = a.workspace AND overlap_type <> 'name_match'
             AND o.project_a = least(a.project_key, b.project_key)
             AND o.project_b = greatest(a.project_key, b.project_key)
       ) AS content_overlaps,
       total_assets, unique_assets, overlap_count, greatest(0, 100 - 100 * overlap_count / total_assets) AS merge_score
FROM members a
JOIN members b USING (workspace)
JOIN workspaces USING (workspace)
