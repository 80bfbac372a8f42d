-- uses: upstream_failure_exposure
WITH RECURSIVE parents AS (
    SELECT logscan_id, last(writer_id ORDER BY writer_end_ts, writer_id) AS parent_id
    FROM audit_records LEFT JOIN upstream_failure_exposure USING (logscan_id)
    WHERE run_status_code = 3
    GROUP BY logscan_id
), traced (logscan_id, parent_id, root_id, depth) AS (
    SELECT logscan_id, parent_id, logscan_id, 0 FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT parents.logscan_id, parents.parent_id, root_id, depth + 1
    FROM parents JOIN traced ON traced.logscan_id = parents.parent_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS cascade_size
FROM traced
