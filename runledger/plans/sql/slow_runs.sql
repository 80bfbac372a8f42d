WITH runs AS (
    SELECT logscan_id, task_name, session_start_ts,
           (epoch_us(session_end_ts) - epoch_us(session_start_ts)) // 1000000 AS run_seconds
    FROM audit_records
    WHERE task_name IS NOT NULL AND run_status_code <> 3 AND session_end_ts >= session_start_ts
)
SELECT *, CAST(quantile_cont(run_seconds, 0.5) OVER recent AS DOUBLE) AS baseline_seconds
FROM runs
WINDOW recent AS (
    PARTITION BY task_name ORDER BY session_start_ts, logscan_id
    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent >= 5 AND run_seconds > 2 * baseline_seconds
