WITH starts AS (
    SELECT DISTINCT task_name, session_start_ts AS gap_end
    FROM audit_records
    WHERE task_name IS NOT NULL AND session_start_ts IS NOT NULL
), neighbours AS (
    SELECT task_name, lag(gap_end) OVER (PARTITION BY task_name ORDER BY gap_end) AS gap_start, gap_end
    FROM starts
), gaps AS (
    SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM neighbours
    WHERE gap_start IS NOT NULL
), usual AS (
    SELECT task_name, list_sort(list(gap_seconds))[(count(*) + 1) // 2] AS usual_seconds
    FROM gaps
    GROUP BY task_name
    HAVING count(*) >= 5
)
SELECT *
FROM gaps JOIN usual USING (task_name)
WHERE 2 * gap_seconds > 3 * usual_seconds AND gap_seconds >= 3600
