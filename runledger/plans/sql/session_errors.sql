-- uses: error_lines, structured_records
WITH messages AS (
    SELECT logscan_id, line_number,
           regexp_replace(
               regexp_replace(line, '^\[?\d{4}-\d{2}-\d{2}\]?[\t-\r\x85\pZ]*', ''),
               '^[\pL\pN_]+\s+\[[^\]]+\]\s+\S+(\s+-)?[\t-\r\x85\pZ]*', ''
           ) AS message
    FROM session_lines JOIN error_lines USING (logscan_id, line_number, scan_timestamp)
    WHERE is_error AND NOT structured
    UNION ALL
    SELECT logscan_id, line_number, coalesce(message, 'Unknown error')
    FROM structured_records
    WHERE is_error
)
SELECT logscan_id, message, min(line_number) AS first_line
FROM messages
GROUP BY ALL
