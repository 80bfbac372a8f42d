-- uses: session_errors
WITH evidence AS (
    SELECT logscan_id,
           CASE WHEN bool_or(NOT structured AND regexp_matches(
                    lowered, 'session run completed with failure|session failed|aborted|terminated'
                )) THEN 'failure_marker'
                WHEN bool_or(NOT structured AND regexp_matches(
                    lowered, 'session run completed successfully|session completed'
                )) THEN 'success_marker'
                WHEN logscan_id IN (SELECT logscan_id FROM session_errors) THEN 'errors'
                ELSE 'default'
           END AS decided_by
    FROM session_lines
    GROUP BY logscan_id
)
SELECT logscan_id,
       if(decided_by IN ('failure_marker', 'errors'), 3, 1) AS run_status_code,
       if(run_status_code = 3, 'Failed', 'Success') AS run_status,
       decided_by
FROM evidence
