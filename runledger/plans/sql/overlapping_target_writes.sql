WITH writes AS (
    SELECT DISTINCT element ->> '$' AS table_name, logscan_id, task_name, file_name,
           session_start_ts, session_end_ts
    FROM audit_records, unnest(json_extract(TRY_CAST(target_name AS JSON), '$[*]')) AS t(element)
    WHERE json_type(element) = 'VARCHAR' AND table_name <> '' AND session_end_ts > session_start_ts
)
SELECT own.logscan_id, own.table_name, own.task_name, count(*) AS clashing_runs
FROM writes AS own
JOIN writes AS other
    ON other.table_name = own.table_name
    AND other.file_name <> own.file_name
    AND other.session_start_ts < own.session_end_ts
    AND own.session_start_ts < other.session_end_ts
GROUP BY ALL
