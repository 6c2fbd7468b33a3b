WITH compared AS (
    SELECT b.project_key, b.asset_id,
           CASE WHEN c.asset_id IS NULL THEN ['missing'] ELSE [name FOR name IN [
               CASE WHEN b.state <> c.state THEN 'state_changed' END,
               CASE WHEN len(c.errors) > len(b.errors) THEN 'errors_increased' END,
               CASE WHEN len(c.review_flags) > len(b.review_flags) THEN 'flags_increased' END,
               CASE WHEN b.target_type IS NOT NULL AND c.target_type IS NULL THEN 'target_lost' END
           ] IF name IS NOT NULL] END AS regressions
    FROM registry_assets b
    LEFT JOIN registry_assets c
           ON c.snapshot_id = 'current' AND c.project_key = b.project_key AND c.asset_id = b.asset_id
    WHERE b.snapshot_id = 'baseline'
)
SELECT *, len(regressions) = 0 AS passed, 100 * avg(passed::INT) OVER (PARTITION BY project_key) AS pass_rate
FROM compared
