-- uses: session_lines
-- DuckDB's \b knows only ASCII, so word edges are spelled out.
SELECT DISTINCT logscan_id, line_number, scan_timestamp, matching_line,
       NOT regexp_matches(lowered,
           '(^|[^\pL\pN_])(done\..*?(pass|warn|error|skip|no-op|total)\s*='
           '|((pass|success|ok)\d*|error\s*=\s*0|completed successfully)($|[^\pL\pN_]))') AS is_error
FROM session_lines
WHERE regexp_matches(lowered,
    '(^|[^\pL\pN_])(error|fatal|fail(ed|ure)?|exception|traceback|rollback|abort|terminated'
    '|nullpointerexception|unhandled|segmentation fault|exit code\s*[:=]?\s*\d+'
    '|task .* failed|connection.*(refused|timed out))($|[^\pL\pN_])')
