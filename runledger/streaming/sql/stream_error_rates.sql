WITH judged AS (
    SELECT upper(system_type) AS system_type,
           time_bucket(INTERVAL 15 MINUTES, coalesce(line_timestamp, scan_timestamp)) AS quarter_start,
           regexp_matches(lower(matching_line),
               '(^|[^\pL\pN_])(error|fatal|fail(ed|ure)?|exception|traceback|rollback|abort|terminated'
               '|nullpointerexception|unhandled|segmentation fault|exit code\s*[:=]?\s*\d+'
               '|task .* failed|connection.*(refused|timed out))($|[^\pL\pN_])')
           AND NOT regexp_matches(lower(matching_line),
               '(^|[^\pL\pN_])(done\..*?(pass|warn|error|skip|no-op|total)\s*='
               '|((pass|success|ok)\d*|error\s*=\s*0|completed successfully)($|[^\pL\pN_]))') AS is_error
    FROM logscan_results
)
SELECT system_type,
       quarter_start - to_minutes(back) AS window_start,
       count(*) AS line_count,
       count(*) FILTER (is_error) AS error_count,
       error_count / line_count AS error_rate
FROM judged, unnest([0, 15, 30, 45]) AS t(back)
GROUP BY system_type, window_start
