SELECT id, line_number, file_name, line_timestamp, matching_line, system_type, scan_timestamp
FROM logscan_results
QUALIFY row_number() OVER (PARTITION BY id, line_number ORDER BY scan_timestamp) = 1
