-- uses: asset_contents
WITH names AS (
    SELECT asset_type, name, list_sort(letters) AS letters, count(*) AS asset_count FROM asset_contents GROUP BY ALL
)
SELECT DISTINCT ON (a.asset_type, a.name) a.asset_type, a.name, a.asset_count, b.name AS similar_name,
       len(list_intersect(a.letters, b.letters)) / list_unique(a.letters || b.letters) AS similarity
FROM names a
JOIN names b ON a.asset_type = b.asset_type AND a.name <> b.name
WHERE similarity >= 0.85
ORDER BY similarity DESC, b.letters,
         CASE WHEN b.letters <> a.letters OR b.name < a.name THEN b.name END NULLS LAST, b.name DESC
