WITH runs AS (
    SELECT * REPLACE (upper(system_type) AS system_type),
           CAST(coalesce(session_start_ts, lastupdated) AS DATE) AS run_day,
           epoch_us(session_end_ts) - epoch_us(session_start_ts) AS micros
    FROM audit_records
)
SELECT ['day_system', 'day', 'system', 'all'][grouping(run_day, system_type) + 1] AS grain,
       run_day,
       system_type,
       count(*) AS runs,
       count(*) FILTER (run_status_code = 3) AS failed_runs,
       count(*) FILTER (run_status_code = 3) / count(*) AS failure_rate,
       count(warnings) AS warned_runs,
       count(*) FILTER (run_status_code <> 3 AND error_message <> 'NA') AS succeeded_with_errors,
       TRY_CAST(sum(coalesce(target_success_rowcnt, 0)) AS BIGINT) AS rows_written,
       CAST(coalesce(sum(micros // 1000000) FILTER (micros >= 0), 0) AS BIGINT) AS run_seconds
FROM runs
GROUP BY CUBE (run_day, system_type)
