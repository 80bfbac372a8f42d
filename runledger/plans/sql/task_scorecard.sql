WITH tasks AS (
    SELECT task_name,
           count(*) AS runs,
           count(*) FILTER (run_status_code = 3) AS failed_runs,
           list_sort(list((epoch_us(session_end_ts) - epoch_us(session_start_ts)) // 1000000)
               FILTER (session_end_ts >= session_start_ts)) AS seconds,
           TRY_CAST(sum(coalesce(source_error_rowcnt, 0)) + sum(coalesce(target_error_rowcnt, 0))
               AS BIGINT) AS rejected_rows
    FROM audit_records
    WHERE task_name IS NOT NULL
    GROUP BY task_name
)
SELECT task_name,
       runs,
       failed_runs,
       coalesce(len(seconds), 0) AS timed_runs,
       seconds[(len(seconds) + 1) // 2] AS median_seconds,
       seconds[(95 * len(seconds) + 99) // 100] AS p95_seconds,
       seconds[-1] AS max_seconds,
       rejected_rows
FROM tasks
