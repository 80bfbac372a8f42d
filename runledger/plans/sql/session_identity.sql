-- uses: structured_records
WITH candidates AS (
    SELECT logscan_id, line_number, scan_timestamp,
           regexp_extract(flat, 'run id\s*:\s*(\p{Nd}+)', 1) AS run,
           coalesce(
               nullif(regexp_extract(flat, 'task name\s*[:,][\t-\r\x85\pZ]*(.*)', 1), ''),
               regexp_extract(flat, 'starting ingestion job\s*[:,][\t-\r\x85\pZ]*(.*)', 1)
           ) AS task,
           regexp_extract(flat, '(?:user:|started by:)[\t-\r\x85\pZ]*(.*)', 1) AS person
    FROM (SELECT *, if(structured, '', lowered) AS flat FROM session_lines)
    UNION ALL
    SELECT logscan_id, line_number, scan_timestamp, NULL, service_name, user_id
    FROM structured_records
)
SELECT logscan_id,
       first(run ORDER BY line_number, scan_timestamp) FILTER (run <> '') AS task_run_id,
       nullif(first(task ORDER BY line_number, scan_timestamp) FILTER (task <> ''), 'NA') AS task_name,
       nullif(first(person ORDER BY line_number, scan_timestamp) FILTER (person <> ''), 'NA') AS username
FROM candidates
GROUP BY logscan_id
