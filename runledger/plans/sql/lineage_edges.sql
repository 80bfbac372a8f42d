WITH links AS (
    SELECT DISTINCT s.element ->> '$' AS source_table, t.element ->> '$' AS target_table,
           logscan_id, task_name, run_status_code, session_end_ts
    FROM audit_records,
         unnest(json_extract(TRY_CAST(source_name AS JSON), '$[*]')) AS s(element),
         unnest(json_extract(TRY_CAST(target_name AS JSON), '$[*]')) AS t(element)
    WHERE json_type(s.element) = 'VARCHAR' AND source_table <> ''
        AND json_type(t.element) = 'VARCHAR' AND target_table <> ''
)
SELECT source_table, target_table,
       count(*) AS runs,
       count(*) FILTER (run_status_code = 3) AS failed_runs,
       count(DISTINCT task_name) AS tasks,
       max(session_end_ts) FILTER (run_status_code <> 3) AS last_success_ts
FROM links
GROUP BY ALL
