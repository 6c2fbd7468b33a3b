-- uses: current_assets, pii_column_names, cross_checks, fidelity_scores
WITH projects AS (SELECT DISTINCT project_key, project_score FROM fidelity_scores),
stages AS (
    SELECT project_key, 'validate' AS stage, NULL::DOUBLE AS fidelity,
           sum((state = 'failed')::INT + (len(errors) > 0)::INT + (len(review_flags) > 0)::INT
               + (state IN ('converted', 'validated') AND target_type IS NULL)::INT)::BIGINT AS findings
    FROM current_assets
    GROUP BY project_key
    UNION ALL SELECT project_key, 'governance', NULL, count(strict_label)
    FROM projects LEFT JOIN pii_column_names USING (project_key) GROUP BY project_key
    UNION ALL SELECT project_key, 'compare', NULL, count(finding)
    FROM projects LEFT JOIN cross_checks USING (project_key) GROUP BY project_key
    UNION ALL SELECT project_key, 'report', project_score, 0 FROM projects
)
SELECT project_key, stage, CASE WHEN findings > 0 OR fidelity < 80 THEN 'warning' ELSE 'passed' END AS status, findings,
       fidelity, (sum(findings) OVER (PARTITION BY project_key))::BIGINT AS total_findings
FROM stages
