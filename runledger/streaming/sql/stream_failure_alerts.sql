WITH parsed AS (
    SELECT *,
           TRY_CAST(regexp_replace(matching_line, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS JSON) AS record
    FROM logscan_results
)
SELECT id AS logscan_id, file_name, system_type, line_number, matching_line
FROM parsed
WHERE CASE
    WHEN upper(system_type) IN ('CDGC', 'EXCEL', 'CSV')
    THEN json_type(record, '$.level') = 'VARCHAR'
        AND regexp_matches(upper(record ->> '$.level'), 'ERROR|EXCEPTION|FAIL')
    ELSE regexp_matches(
        lower(matching_line), 'session run completed with failure|session failed|aborted|terminated'
    )
END
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_number, scan_timestamp) = 1
