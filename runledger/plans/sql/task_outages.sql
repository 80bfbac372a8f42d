WITH runs AS (
    SELECT logscan_id, task_name, session_start_ts, run_status_code = 3 AS failed,
           row_number() OVER (PARTITION BY task_name ORDER BY session_start_ts, logscan_id) AS place
    FROM audit_records
    WHERE task_name IS NOT NULL AND session_start_ts IS NOT NULL
), failures AS (
    SELECT *, place - row_number() OVER (PARTITION BY task_name ORDER BY place) AS streak
    FROM runs
    WHERE failed
), outages AS (
    SELECT arg_min(logscan_id, place) AS first_id, task_name, min(session_start_ts) AS outage_start,
           count(*) AS failed_runs, max(place) + 1 AS place
    FROM failures
    GROUP BY task_name, streak
)
SELECT first_id, task_name, outage_start, failed_runs,
       session_start_ts AS recovered_at,
       (epoch_us(session_start_ts) - epoch_us(outage_start)) // 1000000 AS recovery_seconds
FROM outages LEFT JOIN runs USING (task_name, place)
