WITH watermark AS (
    SELECT CAST(coalesce(nullif(trim(max(last_run), E' \t\r\n'), ''), '1970-01-01') AS TIMESTAMP)
    FROM run_watermarks
    WHERE system_type = '__audit__'
), stored AS (
    SELECT id, line_number, scan_timestamp, lastupdated,
           scan_timestamp > (FROM watermark) AS is_new,
           regexp_full_match(coalesce(matching_line, ''), '[\t-\r\x85\pZ]*') AS is_blank
    FROM logscan_results LEFT JOIN audit_records ON logscan_id = id
)
SELECT id AS logscan_id,
       count(*) AS row_count,
       count(*) - count(DISTINCT line_number) AS repeated_rows,
       count(*) FILTER (is_blank) AS blank_rows,
       CASE WHEN bool_and(is_blank) THEN 'blank'
            WHEN lastupdated IS NOT NULL THEN 'audited'
            WHEN bool_or(is_new) THEN 'pending'
            ELSE 'missed'
       END AS verdict,
       if(lastupdated IS NULL, NULL, count(*) FILTER (scan_timestamp > lastupdated)) AS rows_after_audit
FROM stored
GROUP BY id, lastupdated
