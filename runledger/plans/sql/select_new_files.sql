SELECT file_path,
       system_type,
       if(
           system_type IS NULL,
           NULL,
           coalesce(try_strptime(last_run, '%Y-%m-%d %H:%M:%S'), TIMESTAMP '1970-01-01')
       ) AS since_ts,
       CASE WHEN system_type IS NULL THEN 'unconfigured'
            WHEN NOT regexp_matches(file_path, '\.(log|txt|csv|json|xml)$') THEN 'wrong_extension'
            WHEN modified_at <= since_ts THEN 'not_modified'
            WHEN file_text IS NULL THEN 'unreadable'
            WHEN upper(system_type) IN ('CDGC', 'EXCEL') OR ends_with(file_path, '.csv') THEN 'csv'
            ELSE 'flat'
       END AS verdict
FROM log_files
LEFT JOIN scan_config ON log_file_path = regexp_extract(file_path, '^(.*)/', 1)
LEFT JOIN run_watermarks USING (system_type)
