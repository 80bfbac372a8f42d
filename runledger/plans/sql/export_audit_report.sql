WITH runs AS (
    SELECT *, [
        [element ->> '$' FOR element IN json_extract(TRY_CAST(stored AS JSON), '$[*]')
         IF json_type(element) = 'VARCHAR']
        FOR stored IN [source_name, target_name, error_message]
    ] AS strings
    FROM audit_records
)
SELECT nullif(logscan_id, '') AS logscan_id,
       CAST(coalesce(session_start_ts, lastupdated) AS DATE) AS run_day,
       nullif(task_name, '') AS task_name,
       nullif(username, '') AS username,
       nullif(run_status, '') AS run_status,
       session_start_ts,
       (epoch_us(session_end_ts) - epoch_us(session_start_ts)) // 1000000 AS run_seconds,
       nullif(array_to_string(strings[1], '; '), '') AS sources,
       nullif(array_to_string(strings[2], '; '), '') AS targets,
       nullif(array_to_string(strings[3], chr(10)), '') AS errors,
       target_success_rowcnt AS rows_written
FROM runs
