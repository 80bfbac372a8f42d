-- uses: session_lines
SELECT DISTINCT logscan_id, line_number, scan_timestamp,
       fields['serviceName'] AS service_name,
       if(lower(fields['userId']) IN ('', 'null'), NULL, fields['userId']) AS user_id,
       fields['message'] AS message,
       if(
           regexp_full_match(left(fields['timestamp'], 23), '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d+'),
           TRY_CAST(left(fields['timestamp'], 23) AS TIMESTAMP),
           NULL
       ) AS record_ts,
       regexp_matches(upper(coalesce(fields['level'], '')), 'ERROR|EXCEPTION|FAIL') AS is_error,
       contains(upper(coalesce(fields['level'], '')), 'WARN') AS is_warning
FROM (
    SELECT *, TRY_CAST(TRY_CAST(line AS JSON) AS MAP(VARCHAR, VARCHAR)) AS fields
    FROM session_lines
    WHERE structured AND starts_with(line, '{')
)
WHERE fields IS NOT NULL
