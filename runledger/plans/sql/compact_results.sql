WITH copies AS (
    SELECT id, CAST(scan_timestamp AS DATE) AS scan_day, upper(system_type) AS system_type,
           row_number() OVER (PARTITION BY id, line_number ORDER BY scan_timestamp) = 1 AS kept
    FROM logscan_results
)
SELECT scan_day, system_type,
       count(*) AS rows_before,
       count(*) FILTER (kept) AS rows_after,
       count(DISTINCT id) FILTER (kept) AS sessions_after
FROM copies
GROUP BY ALL
