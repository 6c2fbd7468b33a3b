-- uses: current_assets, migration_validation
WITH projects AS (
    SELECT project_key, unnest(['schema', 'completeness', 'review_flag']) AS category,
           count(*) FILTER (state IN ('converted', 'deployed', 'validated')) AS assets_validated,
           count(failing.asset_id) AS assets_failed,
           count(*) FILTER (state = 'discovered') AS not_processed,
           count(*) FILTER (state IN ('failed', 'deploy_failed', 'validation_failed')) AS prior_failures,
           count(*) FILTER (state IN ('converting', 'deploying', 'validating')) AS stuck
    FROM current_assets
    LEFT JOIN (SELECT DISTINCT project_key, asset_id FROM migration_validation WHERE severity = 'error') failing
    USING (project_key, asset_id)
    GROUP BY project_key
)
SELECT project_key, category, count(severity) AS findings, count(*) FILTER (severity = 'info') AS passed,
       count(*) FILTER (severity = 'warning') AS warnings, count(*) FILTER (severity = 'error') AS failed,
       assets_validated, assets_failed,
       100 * (assets_validated - assets_failed) / greatest(assets_validated, 1) AS success_rate,
       not_processed, prior_failures, stuck
FROM projects
LEFT JOIN migration_validation USING (project_key, category)
GROUP BY ALL
