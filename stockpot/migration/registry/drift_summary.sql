-- uses: drift_check
SELECT project_key, baseline_assets, current_assets, count(severity) AS drift_count,
       count(*) FILTER (severity = 'info') AS info_count, count(*) FILTER (severity = 'warning') AS warning_count,
       count(*) FILTER (severity = 'breaking') AS breaking_count, breaking_count > 0 AS has_breaking_changes
FROM (
    SELECT project_key, count(*) FILTER (snapshot_id = 'baseline') AS baseline_assets,
           count(*) FILTER (snapshot_id = 'current') AS current_assets
    FROM registry_assets
    GROUP BY project_key
)
LEFT JOIN drift_check USING (project_key)
WHERE baseline_assets > 0
GROUP BY project_key, baseline_assets, current_assets
