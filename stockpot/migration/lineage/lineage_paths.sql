-- uses: lineage_edges
WITH RECURSIVE paths AS (
    SELECT project_key, source_id, target_id FROM lineage_edges
    UNION
    SELECT p.project_key, p.source_id, e.target_id
    FROM paths p
    JOIN lineage_edges e ON e.project_key = p.project_key AND e.source_id = p.target_id
)
SELECT * FROM paths
