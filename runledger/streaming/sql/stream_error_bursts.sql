WITH errors AS (
    SELECT id, line_number, line_timestamp,
           line_timestamp > lag(line_timestamp) OVER (PARTITION BY id ORDER BY line_timestamp)
               + INTERVAL 5 MINUTES AS after_pause
    FROM logscan_results
    WHERE line_timestamp IS NOT NULL
           AND regexp_matches(lower(matching_line),
               '(^|[^\pL\pN_])(error|fatal|fail(ed|ure)?|exception|traceback|rollback|abort|terminated'
               '|nullpointerexception|unhandled|segmentation fault|exit code\s*[:=]?\s*\d+'
               '|task .* failed|connection.*(refused|timed out))($|[^\pL\pN_])')
           AND NOT regexp_matches(lower(matching_line),
               '(^|[^\pL\pN_])(done\..*?(pass|warn|error|skip|no-op|total)\s*='
               '|((pass|success|ok)\d*|error\s*=\s*0|completed successfully)($|[^\pL\pN_]))')
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY line_timestamp) AS burst
    FROM errors
)
SELECT id AS logscan_id,
       min(line_timestamp) AS burst_start,
       max(line_timestamp) AS burst_end,
       count(*) AS error_count,
       min(line_number) AS first_line
FROM numbered
GROUP BY id, burst
