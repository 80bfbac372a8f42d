WITH sessions AS (
    SELECT id AS logscan_id, max(scan_timestamp) AS newest_scan, count(*) AS stored_rows
    FROM logscan_results
    GROUP BY id
)
SELECT logscan_id,
       newest_scan,
       CASE WHEN newest_scan >= TIMESTAMP '2024-10-21' THEN 'recent'
            WHEN lastupdated IS NULL THEN 'unaudited'
            WHEN newest_scan > lastupdated THEN 'audit_behind'
            ELSE 'archived'
       END AS outcome,
       if(outcome = 'archived', 0, stored_rows) AS live_rows,
       stored_rows - live_rows AS archived_rows
FROM sessions LEFT JOIN audit_records USING (logscan_id)
