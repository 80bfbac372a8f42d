WITH loads AS (
    SELECT DISTINCT element ->> '$' AS table_name, logscan_id, session_end_ts, run_status_code
    FROM audit_records, unnest(json_extract(TRY_CAST(target_name AS JSON), '$[*]')) AS t(element)
    WHERE json_type(element) = 'VARCHAR' AND table_name <> ''
        AND session_end_ts <= TIMESTAMP '2024-10-14 00:00:00'
), successes AS (
    SELECT table_name, session_end_ts AS last_success_ts, logscan_id AS last_success_id
    FROM loads
    WHERE run_status_code <> 3
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY session_end_ts DESC, logscan_id DESC) = 1
)
SELECT table_name, last_success_ts, last_success_id,
       (epoch_us(TIMESTAMP '2024-10-14 00:00:00') - epoch_us(last_success_ts)) // 1000000 AS age_seconds,
       count(*) FILTER (
           run_status_code = 3 AND (last_success_ts IS NULL OR session_end_ts > last_success_ts)
       ) AS failures_since
FROM loads LEFT JOIN successes USING (table_name)
GROUP BY table_name, last_success_ts, last_success_id
