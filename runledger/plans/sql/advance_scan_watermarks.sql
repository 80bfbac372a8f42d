-- uses: select_new_files
WITH newest AS (
    SELECT system_type, strftime(max(modified_at), '%Y-%m-%d %H:%M:%S') AS moved_to
    FROM select_new_files JOIN log_files USING (file_path)
    WHERE verdict IN ('flat', 'csv', 'unreadable')
    GROUP BY system_type
)
SELECT system_type, coalesce(moved_to, last_run) AS last_run, moved_to IS NOT NULL AS advanced
FROM run_watermarks FULL JOIN newest USING (system_type)
