-- uses: last_writers
WITH RECURSIVE feeders AS (
    SELECT logscan_id, last(writer_id ORDER BY writer_end_ts, writer_id) AS feeder_id
    FROM last_writers
    GROUP BY logscan_id
), timed AS (
    SELECT *, (epoch_us(session_end_ts) - epoch_us(session_start_ts)) // 1000000 AS seconds
    FROM audit_records LEFT JOIN feeders USING (logscan_id)
    WHERE session_end_ts >= session_start_ts
), paths (logscan_id, origin_id, began, path_runs, working_seconds, slowest) AS (
    SELECT logscan_id, logscan_id, session_start_ts, 1::BIGINT, seconds,
           {'seconds': seconds, 'id': logscan_id}
    FROM timed
    WHERE feeder_id IS NULL
    UNION ALL
    SELECT timed.logscan_id, origin_id, began, path_runs + 1, working_seconds + seconds,
           greatest(slowest, {'seconds': seconds, 'id': timed.logscan_id})
    FROM timed JOIN paths ON paths.logscan_id = feeder_id
)
SELECT origin_id,
       count(*) OVER flow AS runs,
       count(*) FILTER (run_status_code = 3) OVER flow AS failed_runs,
       count(DISTINCT upper(system_type)) OVER flow AS systems,
       logscan_id AS last_id,
       (epoch_us(session_end_ts) - epoch_us(began)) // 1000000 AS elapsed_seconds,
       path_runs,
       working_seconds,
       slowest.id AS slowest_id
FROM paths JOIN timed USING (logscan_id)
WINDOW flow AS (PARTITION BY origin_id)
QUALIFY row_number() OVER (PARTITION BY origin_id ORDER BY session_end_ts DESC, logscan_id DESC) = 1
