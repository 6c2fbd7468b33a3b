SELECT session_date, count(*) AS row_count, sum(page_views)::BIGINT AS page_views,
       max(loaded_at) >= TIMESTAMP '2024-12-01' AS reloaded
FROM web_sessions
GROUP BY session_date
