SELECT unnest(['keep_first', 'keep_latest']) AS keep_policy, session_id, user_id, page_views, started_at,
       unnest([earliest, latest]) AS loaded_at, copies
FROM (
    SELECT * EXCLUDE (loaded_at), min(loaded_at) AS earliest, max(loaded_at) AS latest, count(*) AS copies
    FROM web_sessions
    GROUP BY ALL
)
