SELECT * EXCLUDE (definition),
       CASE WHEN json_valid(definition) AND regexp_matches(definition, '^\s*\{') THEN definition END::JSON AS doc
FROM project_exports
WHERE doc IS NOT NULL
