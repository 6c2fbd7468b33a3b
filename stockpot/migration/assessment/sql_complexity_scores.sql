-- uses: current_assets
WITH spaced AS (
    SELECT *, asset_type = 'recipe.sql' AS is_sql,
           ' ' || regexp_replace(regexp_replace(upper(payload), '[^\pL\pN_\s]', ' # ', 'g'), '\s+', ' ', 'g') || ' '
               AS words
    FROM current_assets
),
penalties AS (
    SELECT *,
           15 * contains(words, ' CONNECT BY ')::INT + 10 * contains(words, ' MERGE INTO ')::INT
           + 20 * contains(words, ' CURSOR ')::INT + 20 * regexp_matches(words, ' BEGIN (.* )?END ')::INT
           + 5 * contains(words, ' PIVOT ')::INT + 5 * contains(words, ' UNPIVOT ')::INT
           + 10 * contains(words, ' LATERAL ')::INT + 10 * contains(words, ' FOR XML ')::INT
           + 15 * contains(words, ' XMLTABLE ')::INT + 5 * contains(words, ' ROWNUM ')::INT
           + 15 * contains(words, ' CONNECT_BY_ROOT ')::INT + 10 * (len(string_split(payload, chr(10))) > 200)::INT
               AS penalty
    FROM spaced
)
SELECT project_key, count(*) FILTER (is_sql) AS recipe_count,
       coalesce(sum(penalty) FILTER (is_sql), 0)::BIGINT AS total_penalty,
       greatest(0, 100 - total_penalty / greatest(recipe_count, 1)) AS sql_complexity
FROM penalties
GROUP BY project_key
