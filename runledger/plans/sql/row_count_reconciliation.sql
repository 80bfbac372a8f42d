WITH balances AS (
    SELECT *, CAST(target_success_rowcnt AS HUGEINT) + target_error_rowcnt AS handled
    FROM audit_records
)
SELECT logscan_id, task_name, run_status,
       source_success_rowcnt AS rows_read,
       target_success_rowcnt AS rows_written,
       target_error_rowcnt AS rows_rejected,
       TRY_CAST(source_success_rowcnt - handled AS BIGINT) AS unaccounted,
       target_error_rowcnt / nullif(handled, 0) AS reject_rate,
       CASE WHEN source_success_rowcnt > handled THEN 'lost'
            WHEN source_success_rowcnt < handled THEN 'gained'
            WHEN target_error_rowcnt > 0 OR source_error_rowcnt > 0 THEN 'rejected'
       END AS finding
FROM balances
WHERE finding IS NOT NULL
