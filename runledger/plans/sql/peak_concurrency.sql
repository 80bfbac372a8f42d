-- Each run is cut into its hours. Within an hour, the peak is reached where some piece starts.
WITH run_hours AS (
    SELECT upper(system_type) AS system_type, session_start_ts, session_end_ts,
           unnest(range(date_trunc('hour', session_start_ts), session_end_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM audit_records
    WHERE session_end_ts > session_start_ts
), instants AS (
    SELECT DISTINCT system_type, hour_start, greatest(session_start_ts, hour_start) AS instant
    FROM run_hours
), levels AS (
    SELECT instants.system_type, instants.hour_start, count(*) AS in_hour,
           count(*) FILTER (session_start_ts <= instant AND instant < session_end_ts) AS at_instant
    FROM instants
    JOIN run_hours
        ON run_hours.system_type IS NOT DISTINCT FROM instants.system_type
        AND run_hours.hour_start = instants.hour_start
    GROUP BY instants.system_type, instants.hour_start, instant
)
SELECT system_type, hour_start, max(in_hour) AS active_runs, max(at_instant) AS peak_runs
FROM levels
GROUP BY ALL
