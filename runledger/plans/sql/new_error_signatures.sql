-- uses: run_signatures
SELECT signature,
       min(run_time) AS first_seen,
       first(logscan_id ORDER BY run_time, logscan_id) AS first_id,
       count(*) AS runs,
       count(*) FILTER (run_status_code = 3) AS failed_runs
FROM run_signatures
GROUP BY signature
HAVING first_seen >= TIMESTAMP '2024-10-07 00:00:00'
