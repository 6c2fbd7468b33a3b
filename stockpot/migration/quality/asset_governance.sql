-- uses: current_assets
SELECT project_key, asset_id,
       [name FOR name IN [
           CASE WHEN contains(asset_name, ' ') THEN 'spaces' END,
           CASE WHEN asset_name <> lower(asset_name) AND NOT contains(asset_name, '_') THEN 'mixed_case' END,
           CASE WHEN NOT regexp_full_match(asset_name, '[\w.-]*') THEN 'special_characters' END
       ] IF name IS NOT NULL] AS naming_violations,
       CASE WHEN len(errors) > 0 THEN 'warning' WHEN len(review_flags) > 0 THEN 'promoted'
            WHEN target_type IS NOT NULL THEN 'certified' ELSE 'unendorsed' END AS endorsement,
       count(*) OVER (PARTITION BY project_key, endorsement) AS endorsement_count
FROM current_assets
