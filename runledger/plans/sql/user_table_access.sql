WITH sides AS (
    SELECT logscan_id, lower(username) AS username, run_status_code, session_start_ts,
           unnest(['source', 'target']) AS side, unnest([source_name, target_name]) AS stored
    FROM audit_records
), accesses AS (
    SELECT DISTINCT sides.*, element ->> '$' AS table_name
    FROM sides, unnest(json_extract(TRY_CAST(stored AS JSON), '$[*]')) AS t(element)
    WHERE json_type(element) = 'VARCHAR' AND table_name <> ''
)
SELECT username, side, table_name,
       count(*) AS runs,
       count(*) FILTER (run_status_code = 3) AS failed_runs,
       min(session_start_ts) AS first_start,
       max(session_start_ts) AS last_start
FROM accesses
GROUP BY ALL
