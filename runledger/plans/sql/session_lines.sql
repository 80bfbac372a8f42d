-- The stored rows, trimmed and numbered. [\t-\r\x85\pZ] is Unicode white space in DuckDB's patterns.
SELECT *,
       id AS logscan_id,
       regexp_replace(coalesce(matching_line, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS line,
       lower(line) AS lowered,
       row_number() OVER in_order AS place,
       coalesce(upper(first_value(system_type) OVER in_order) IN ('CDGC', 'EXCEL', 'CSV'), false)
           AS structured
FROM logscan_results
WINDOW in_order AS (PARTITION BY id ORDER BY line_number, scan_timestamp)
