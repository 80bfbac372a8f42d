SELECT id AS logscan_id, max(scan_timestamp) AS last_scan, max(line_number) AS last_line
FROM logscan_results
GROUP BY id
HAVING bool_or(regexp_matches(lower(matching_line), 'task name|starting ingestion job'))
    AND NOT bool_or(regexp_matches(lower(matching_line),
        'session run completed (successfully|with failure)|session (completed|failed)|aborted|terminated'))
    AND last_scan < (SELECT max(scan_timestamp) - INTERVAL 1 HOUR FROM logscan_results)
