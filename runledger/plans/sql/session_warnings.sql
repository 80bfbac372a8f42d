-- uses: structured_records
WITH announced AS (
    SELECT logscan_id, line_number,
           regexp_replace(line, '\x1B\[[0-?]*[ -/]*[@-~]', '', 'g') AS plain,
           CASE WHEN regexp_matches(plain, '(?i)<warning>\s*:')
                    THEN regexp_extract(plain, '(?i)<warning>\s*:\s*(.*)', 1)
                WHEN regexp_matches(plain, '(?i)\[warning\]:')
                    THEN regexp_extract(plain, '(?i)\[warning\]:\s*(.*)', 1)
                WHEN regexp_matches(plain, '(?i)warning')
                    THEN regexp_extract(plain, '(?i)warning\s*[:\-]?\s*(.*)', 1)
           END AS rest
    FROM session_lines
    WHERE NOT structured AND contains(lowered, 'warning')
), messages AS (
    SELECT logscan_id, line_number,
           regexp_replace(rest, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS message
    FROM announced
    WHERE rest IS NOT NULL
    UNION ALL
    SELECT logscan_id, line_number, coalesce(message, 'warning')
    FROM structured_records
    WHERE is_warning
)
SELECT logscan_id, message, min(line_number) AS first_line
FROM messages
GROUP BY ALL
