WITH runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY task_name ORDER BY session_start_ts, logscan_id) AS place
    FROM audit_records
    WHERE task_name IS NOT NULL AND session_start_ts IS NOT NULL
)
SELECT task_name,
       count(*) AS runs,
       arg_max(logscan_id, place) AS last_id,
       max(session_start_ts) AS last_start,
       arg_max(run_status, place) AS last_status,
       max(session_start_ts) FILTER (run_status_code <> 3) AS last_success_start,
       count(*) - coalesce(max(place) FILTER (run_status_code <> 3), 0) AS failures_since
FROM runs
GROUP BY task_name
