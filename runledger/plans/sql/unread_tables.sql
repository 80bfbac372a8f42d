WITH sides AS (
    SELECT logscan_id, coalesce(session_start_ts, lastupdated)::DATE AS run_day,
           unnest([false, true]) AS is_load, unnest([source_name, target_name]) AS stored
    FROM audit_records
), accesses AS (
    SELECT DISTINCT sides.*, element ->> '$' AS table_name
    FROM sides, unnest(json_extract(TRY_CAST(stored AS JSON), '$[*]')) AS t(element)
    WHERE json_type(element) = 'VARCHAR' AND table_name <> ''
)
SELECT table_name,
       count(*) FILTER (is_load) AS loads,
       max(run_day) FILTER (is_load) AS last_load_day,
       max(run_day) FILTER (NOT is_load) AS last_read_day
FROM accesses
GROUP BY table_name
HAVING loads > 0 AND (last_read_day IS NULL OR last_load_day - last_read_day > 7)
