-- uses: advance_scan_watermarks
SELECT system_type,
       changed.file_path,
       if(known.file_path IS NULL, 'new', 'changed') AS change_kind,
       changed.modified_at,
       coalesce(try_strptime(last_run, '%Y-%m-%d %H:%M:%S'), TIMESTAMP '1970-01-01') AS since_ts
FROM log_file_updates AS changed
JOIN scan_config ON log_file_path = regexp_extract(changed.file_path, '^(.*)/', 1)
LEFT JOIN advance_scan_watermarks USING (system_type)
LEFT JOIN log_files AS known ON known.file_path = changed.file_path
WHERE regexp_matches(changed.file_path, '\.(log|txt|csv|json|xml)$')
    AND changed.modified_at <= since_ts
    AND (known.file_path IS NULL OR known.file_text IS DISTINCT FROM changed.file_text)
