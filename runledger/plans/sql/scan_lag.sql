WITH sessions AS (
    SELECT upper(first(system_type ORDER BY line_number, scan_timestamp)) AS system_type,
           CAST(max(scan_timestamp) AS DATE) AS scan_day,
           (epoch_us(max(scan_timestamp)) - epoch_us(max(line_timestamp))) // 1000000 AS seconds
    FROM logscan_results
    GROUP BY id
)
SELECT system_type, scan_day,
       count(*) AS sessions,
       count(*) - count(seconds) AS untimed_sessions,
       avg(seconds) AS mean_lag_seconds,
       max(seconds) AS max_lag_seconds
FROM sessions
GROUP BY ALL
