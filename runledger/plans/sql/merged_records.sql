-- uses: fresh_records
-- The audit table after a merge. lastupdated is null where it would be the time of writing.
WITH overlaid AS (
    SELECT logscan_id,
           coalesce(if(fresh.file_name IN blanks, NULL, fresh.file_name), stored.file_name),
           coalesce(if(fresh.system_type IN blanks, NULL, fresh.system_type), stored.system_type),
           coalesce(if(fresh.source_name IN blanks, NULL, fresh.source_name), stored.source_name),
           coalesce(if(fresh.target_name IN blanks, NULL, fresh.target_name), stored.target_name),
           coalesce(if(fresh.task_run_id IN blanks, NULL, fresh.task_run_id), stored.task_run_id),
           coalesce(if(fresh.username IN blanks, NULL, fresh.username), stored.username),
           coalesce(if(fresh.task_name IN blanks, NULL, fresh.task_name), stored.task_name),
           coalesce(if(fresh.warnings IN blanks, NULL, fresh.warnings), stored.warnings),
           coalesce(fresh.session_start_ts, stored.session_start_ts),
           coalesce(fresh.session_end_ts, stored.session_end_ts),
           coalesce(if(fresh.total_duration IN blanks, NULL, fresh.total_duration),
               stored.total_duration),
           coalesce(if(fresh.source_row_detail IN blanks, NULL, fresh.source_row_detail),
               stored.source_row_detail),
           coalesce(if(fresh.target_row_detail IN blanks, NULL, fresh.target_row_detail),
               stored.target_row_detail),
           coalesce(nullif(fresh.source_success_rowcnt, 0), stored.source_success_rowcnt),
           coalesce(nullif(fresh.source_error_rowcnt, 0), stored.source_error_rowcnt),
           coalesce(nullif(fresh.target_success_rowcnt, 0), stored.target_success_rowcnt),
           coalesce(nullif(fresh.target_error_rowcnt, 0), stored.target_error_rowcnt),
           coalesce(if(fresh.error_message IN blanks, NULL, fresh.error_message),
               stored.error_message),
           coalesce(fresh.run_status_code, stored.run_status_code),
           coalesce(if(fresh.run_status IN blanks, NULL, fresh.run_status), stored.run_status)
    FROM (SELECT *, ['', 'NA', '[]', '{}'] AS blanks FROM fresh_records) AS fresh
    JOIN audit_records AS stored USING (logscan_id)
), changes AS (
    SELECT *, NULL::TIMESTAMP AS lastupdated, 'inserted' AS merge_action
    FROM fresh_records ANTI JOIN audit_records USING (logscan_id)
    UNION ALL
    SELECT *, NULL, 'updated'
    FROM (FROM overlaid EXCEPT SELECT * EXCLUDE (lastupdated) FROM audit_records)
)
FROM changes
UNION ALL
SELECT *, 'unchanged' FROM audit_records ANTI JOIN changes USING (logscan_id)
