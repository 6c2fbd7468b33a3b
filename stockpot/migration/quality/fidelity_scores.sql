-- uses: current_assets
SELECT project_key, asset_id,
       greatest(0, 100 - 50 * (state = 'failed')::INT - 10 * least(len(errors), 3) - 10 * least(len(review_flags), 2)
                   - 20 * (state IN ('converted', 'validated') AND target_type IS NULL)::INT)::INT AS score,
       avg(score) OVER (PARTITION BY project_key) AS project_score
FROM current_assets
