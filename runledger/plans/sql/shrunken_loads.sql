SELECT logscan_id, task_name, session_start_ts, target_success_rowcnt AS rows_written,
       quantile_cont(target_success_rowcnt::DOUBLE, 0.5) OVER recent AS usual_rows
FROM audit_records
WHERE task_name IS NOT NULL AND session_start_ts IS NOT NULL AND run_status_code <> 3
WINDOW recent AS (
    PARTITION BY task_name ORDER BY session_start_ts, logscan_id
    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER recent >= 5 AND rows_written::DOUBLE * 4 < usual_rows
