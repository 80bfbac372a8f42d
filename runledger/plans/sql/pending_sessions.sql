WITH watermark AS (
    SELECT CAST(coalesce(nullif(trim(max(last_run), E' \t\r\n'), ''), '1970-01-01') AS TIMESTAMP)
    FROM run_watermarks
    WHERE system_type = '__audit__'
), sessions AS (
    SELECT id AS logscan_id,
           max(scan_timestamp) AS newest_scan,
           count(*) FILTER (scan_timestamp > (FROM watermark)) AS new_rows,
           count(*) AS total_rows
    FROM logscan_results
    GROUP BY id
)
SELECT *,
       row_number() OVER (ORDER BY newest_scan, logscan_id) AS queue_position,
       (queue_position + 99) // 100 AS batch_no
FROM sessions
WHERE new_rows > 0
