SELECT DISTINCT logscan_id, upper(system_type) AS system_type, task_name, run_status_code,
       coalesce(session_start_ts, lastupdated) AS run_time,
       regexp_replace(
           regexp_replace(lower(element ->> '$'), '^[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\]? *', ''),
           '[0-9]+', '#', 'g'
       ) AS signature
FROM audit_records, unnest(json_extract(TRY_CAST(error_message AS JSON), '$[*]')) AS t(element)
WHERE json_type(element) = 'VARCHAR' AND signature <> ''
