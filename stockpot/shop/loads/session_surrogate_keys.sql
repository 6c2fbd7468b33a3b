SELECT session_id, row_number() OVER (ORDER BY min(loaded_at), session_id) AS session_key,
       CASE WHEN min(loaded_at) < TIMESTAMP '2024-12-01' THEN 1 ELSE 2 END AS load_no, min(loaded_at) AS first_loaded_at
FROM web_sessions
GROUP BY session_id
