WITH details AS (
    SELECT CAST(coalesce(session_start_ts, lastupdated) AS DATE) AS run_day,
           unnest(['source', 'target']) AS side,
           TRY_CAST(unnest([source_row_detail, target_row_detail]) AS JSON) AS detail
    FROM audit_records
), members AS (
    SELECT side, entry.key AS table_name, run_day,
           TRY_CAST(entry.value ->> if(side = 'source', '$.output', '$.applied') AS BIGINT) AS good,
           TRY_CAST(entry.value ->> '$.rejected' AS BIGINT) AS rejected
    FROM details, json_each(detail) AS entry
    WHERE json_type(detail) = 'OBJECT'
), daily AS (
    SELECT side, table_name, run_day, count(*) AS loads,
           TRY_CAST(coalesce(sum(good), 0) AS BIGINT) AS good_rows,
           TRY_CAST(coalesce(sum(rejected), 0) AS BIGINT) AS rejected_rows
    FROM members
    GROUP BY ALL
)
SELECT today.*, today.good_rows - yesterday.good_rows AS day_change
FROM daily AS today
LEFT JOIN daily AS yesterday
    ON yesterday.side = today.side
    AND yesterday.table_name = today.table_name
    AND yesterday.run_day = today.run_day - 1
