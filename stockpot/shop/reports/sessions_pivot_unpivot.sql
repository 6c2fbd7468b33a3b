WITH grid AS (
    SELECT session_date,
           unnest((SELECT list(DISTINCT device_type) FROM web_sessions WHERE device_type IS NOT NULL)) AS device_type
    FROM web_sessions
    GROUP BY session_date
)
SELECT grid.session_date, grid.device_type, sum(page_views)::BIGINT AS page_views
FROM grid
LEFT JOIN web_sessions w ON w.session_date IS NOT DISTINCT FROM grid.session_date AND w.device_type = grid.device_type
GROUP BY ALL
