WITH arrivals AS (
    SELECT started_at,
           1 + (loaded_at >= TIMESTAMP '2024-10-01')::INT + (loaded_at >= TIMESTAMP '2024-11-01')::INT
             + (loaded_at >= TIMESTAMP '2024-12-01')::INT AS first_seen
    FROM web_sessions
),
runs AS (
    SELECT run_no::INT AS run_no,
           (SELECT max(started_at) FROM arrivals WHERE first_seen < run_no) AS earlier_watermark,
           (SELECT max(started_at) FROM arrivals WHERE first_seen <= run_no) AS watermark,
           (SELECT count(*) FROM arrivals WHERE first_seen <= run_no) AS source_rows
    FROM generate_series(1, 4) AS numbers(run_no)
),
appended AS (
    SELECT runs.*, count(first_seen) AS rows_appended
    FROM runs
    LEFT JOIN arrivals ON first_seen = run_no AND (earlier_watermark IS NULL OR started_at > earlier_watermark)
    GROUP BY ALL
)
SELECT run_no, rows_appended, watermark, source_rows,
       (sum(rows_appended) OVER (ORDER BY run_no))::BIGINT AS target_rows, source_rows = target_rows AS counts_match
FROM appended
