SELECT user_id, row_number() OVER history AS visit_no, session_id, started_at,
       lag(started_at) OVER history AS previous_start,
       lead(started_at) OVER history AS next_start,
       (sum(page_views) OVER (history ROWS UNBOUNDED PRECEDING))::BIGINT AS running_views,
       avg(page_views) OVER (history ROWS 2 PRECEDING) AS moving_avg_views
FROM web_sessions
WHERE user_id IS NOT NULL AND started_at IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY started_at, session_id, page_views NULLS FIRST)
