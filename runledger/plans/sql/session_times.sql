-- uses: structured_records
WITH times AS (
    SELECT logscan_id, line_timestamp AS shown FROM session_lines
    UNION ALL
    SELECT logscan_id, record_ts FROM structured_records
), bounds AS (
    SELECT logscan_id, min(shown) AS session_start_ts, max(shown) AS session_end_ts,
           (epoch_us(max(shown)) - epoch_us(min(shown))) // 1000000 AS seconds
    FROM times
    GROUP BY logscan_id
)
SELECT logscan_id, session_start_ts, session_end_ts,
       CASE seconds // 86400 WHEN 0 THEN '' WHEN 1 THEN '1 day, ' ELSE seconds // 86400 || ' days, ' END
           || printf('%d:%02d:%02d', seconds // 3600 % 24, seconds // 60 % 60, seconds % 60)
           AS total_duration
FROM bounds
