-- uses: session_status
WITH first_copies AS (
    SELECT logscan_id, line_number, session_lines.matching_line, is_error
    FROM session_lines
    JOIN session_status USING (logscan_id)
    LEFT JOIN error_lines USING (logscan_id, line_number, scan_timestamp)
    WHERE NOT structured AND run_status = 'Failed'
    QUALIFY row_number() OVER (PARTITION BY logscan_id, line_number ORDER BY place) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY logscan_id ORDER BY line_number) AS place
    FROM first_copies
)
SELECT logscan_id,
       CAST(place - min(place) FILTER (is_error) OVER (PARTITION BY logscan_id) AS INTEGER) AS distance,
       line_number,
       matching_line
FROM numbered
QUALIFY abs(distance) <= 3
