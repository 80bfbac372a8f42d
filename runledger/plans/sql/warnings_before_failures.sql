WITH runs AS (
    SELECT * FROM audit_records
    WHERE task_name IS NOT NULL AND session_start_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY task_name, session_start_ts ORDER BY lastupdated DESC, logscan_id DESC
    ) = 1
), followed AS (
    SELECT logscan_id, warnings,
           lead(run_status_code = 3) OVER (
               PARTITION BY task_name ORDER BY session_start_ts, logscan_id
           ) AS fails_next
    FROM runs
    QUALIFY run_status_code <> 3 AND fails_next IS NOT NULL
), warned AS (
    SELECT DISTINCT logscan_id, fails_next,
           regexp_replace(lower(element ->> '$'), '[0-9]+', '#', 'g') AS warning
    FROM followed, unnest(json_extract(TRY_CAST(warnings AS JSON), '$[*]')) AS t(element)
    WHERE json_type(element) = 'VARCHAR' AND warning <> ''
)
SELECT warning,
       count(*) AS runs,
       count(*) FILTER (fails_next) AS next_failed,
       avg(fails_next::INT) AS failure_rate,
       (SELECT avg(fails_next::INT) FROM followed) AS usual_rate
FROM warned
GROUP BY warning
