-- uses: session_identity, session_times, session_status, session_row_counts
-- The audit record of each session with content, without its time of writing.
WITH sessions AS (
    SELECT logscan_id, first(file_name ORDER BY place) AS file_name,
           first(system_type ORDER BY place) AS system_type
    FROM session_lines
    GROUP BY logscan_id
    HAVING bool_or(line <> '')
), mentions (logscan_id, kind, plain) AS (
    SELECT logscan_id, side, table_name FROM session_sources_targets
    UNION ALL SELECT logscan_id, 'warning', message FROM session_warnings
    UNION ALL SELECT logscan_id, 'error', message FROM session_errors
), lists AS (
    SELECT logscan_id,
           '[' || string_agg(quoted, ', ' ORDER BY plain) FILTER (kind = 'source') || ']' AS sources,
           '[' || string_agg(quoted, ', ' ORDER BY plain) FILTER (kind = 'target') || ']' AS targets,
           '[' || string_agg(quoted, ', ' ORDER BY plain) FILTER (kind = 'warning') || ']' AS warnings,
           '[' || string_agg(quoted, ', ' ORDER BY plain) FILTER (kind = 'error') || ']' AS errors
    FROM mentions JOIN json_strings USING (plain)
    GROUP BY logscan_id
)
SELECT logscan_id, file_name, system_type, coalesce(sources, '[]') AS source_name,
       coalesce(targets, '[]') AS target_name, task_run_id, username, task_name, warnings,
       session_start_ts, session_end_ts, total_duration, source_row_detail, target_row_detail,
       source_success_rowcnt, source_error_rowcnt, target_success_rowcnt, target_error_rowcnt,
       coalesce(errors, 'NA') AS error_message, run_status_code, run_status
FROM sessions
JOIN session_identity USING (logscan_id)
JOIN session_times USING (logscan_id)
JOIN session_status USING (logscan_id)
JOIN session_row_counts USING (logscan_id)
LEFT JOIN lists USING (logscan_id)
