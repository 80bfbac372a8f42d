-- For each timed run and source table, the last timed run that had written it before.
WITH reads AS (
    SELECT DISTINCT logscan_id, element ->> '$' AS table_name, run_status, session_start_ts
    FROM audit_records, unnest(json_extract(TRY_CAST(source_name AS JSON), '$[*]')) AS t(element)
    WHERE json_type(element) = 'VARCHAR' AND table_name <> '' AND session_end_ts >= session_start_ts
), writes AS (
    SELECT element ->> '$' AS table_name, session_end_ts AS writer_end_ts,
           max(logscan_id) AS writer_id, arg_max(run_status_code, logscan_id) AS writer_status
    FROM audit_records, unnest(json_extract(TRY_CAST(target_name AS JSON), '$[*]')) AS t(element)
    WHERE json_type(element) = 'VARCHAR' AND session_end_ts >= session_start_ts
    GROUP BY ALL
)
SELECT logscan_id, reads.table_name, run_status, writer_id, writer_end_ts, writer_status
FROM reads
ASOF JOIN writes ON reads.table_name = writes.table_name AND session_start_ts > writer_end_ts
