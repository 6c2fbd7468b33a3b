-- uses: readable_exports
WITH flows AS (
    SELECT DISTINCT ON (project_key) project_key,
           coalesce(doc ->> '$.graph.nodes', doc ->> '$.graph.items')::JSON::MAP(VARCHAR, JSON) AS nodes,
           json_extract(doc, '$.graph.edges[*]') AS edges
    FROM readable_exports
    WHERE item_kind = 'flow'
    ORDER BY export_id DESC
),
nodes AS (
    SELECT project_key, unnest(map_keys(nodes)) AS node_name, unnest(map_values(nodes)) ->> '$.type' AS node_type
    FROM flows
),
edges AS (
    SELECT DISTINCT project_key, edge ->> '$.from' AS source, edge ->> '$.to' AS target
    FROM (SELECT project_key, unnest(edges) AS edge FROM flows)
    WHERE source <> '' AND target <> ''
)
SELECT n.*,
       coalesce(list(source ORDER BY source) FILTER (known.node_name IS NOT NULL), []) AS depends_on,
       coalesce(list(source ORDER BY source) FILTER (known.node_name IS NULL AND source IS NOT NULL), []) AS dangling
FROM nodes n
LEFT JOIN edges e ON e.project_key = n.project_key AND e.target = n.node_name
LEFT JOIN nodes known ON known.project_key = e.project_key AND known.node_name = e.source
GROUP BY ALL
