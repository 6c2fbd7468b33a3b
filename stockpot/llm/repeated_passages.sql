WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), windows AS (
    SELECT doc_id, 13 AS size, place AS start, hash(string_agg(word, ' ') OVER ahead) AS name
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
    UNION ALL
    SELECT doc_id, 2 * size, start, hash(name || ' ' || next_name)
    FROM (SELECT *, lead(name, size) OVER (PARTITION BY doc_id ORDER BY start) AS next_name FROM windows)
    WHERE next_name IS NOT NULL
), copied AS (
    SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY size, name)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + size)) AS place FROM copied WHERE size = 13
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
), longest AS (
    SELECT doc_id, max(size) AS size FROM copied GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256, coalesce(size, 0) AS longest_repeat
FROM split LEFT JOIN kept USING (doc_id) LEFT JOIN longest USING (doc_id)
