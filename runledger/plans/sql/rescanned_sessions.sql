WITH scans AS (
    SELECT file_name, id, min(scan_timestamp) AS first_scan,
           coalesce(list(DISTINCT line_number || ':' || matching_line) FILTER (matching_line IS NOT NULL), [])
               AS pairs
    FROM logscan_results
    GROUP BY file_name, id
), compared AS (
    SELECT file_name, id AS logscan_id, lag(id) OVER in_order AS previous_id,
           len(pairs) - len(list_intersect(pairs, lag(pairs) OVER in_order)) AS added_lines,
           len(lag(pairs) OVER in_order) - len(pairs) + added_lines AS removed_lines
    FROM scans
    WINDOW in_order AS (PARTITION BY file_name ORDER BY first_scan, id)
)
SELECT *,
       CASE WHEN removed_lines > 0 THEN 'changed' WHEN added_lines > 0 THEN 'grown' ELSE 'identical' END
           AS change_kind
FROM compared
WHERE previous_id IS NOT NULL
