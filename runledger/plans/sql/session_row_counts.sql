-- uses: json_strings
WITH loaded AS (
    SELECT logscan_id, side, min(place) AS first_place,
           sum(if(side = 'source', output_rows, applied_rows)) AS good,
           sum(rejected_rows) AS bad,
           arg_max(printf(
               '%s: {"output": %s, "affected": %s, "applied": %s, "rejected": %s}',
               quoted,
               coalesce(CAST(output_rows AS VARCHAR), 'null'),
               coalesce(CAST(affected_rows AS VARCHAR), 'null'),
               coalesce(CAST(applied_rows AS VARCHAR), 'null'),
               coalesce(CAST(rejected_rows AS VARCHAR), 'null')
           ), place) AS entry
    FROM placed_statistics JOIN json_strings ON plain = table_name
    GROUP BY logscan_id, side, table_name
)
SELECT logscan_id,
       TRY_CAST(coalesce(sum(good) FILTER (side = 'source'), 0) AS BIGINT) AS source_success_rowcnt,
       TRY_CAST(coalesce(sum(bad) FILTER (side = 'source'), 0) AS BIGINT) AS source_error_rowcnt,
       TRY_CAST(coalesce(sum(good) FILTER (side = 'target'), 0) AS BIGINT) AS target_success_rowcnt,
       TRY_CAST(coalesce(sum(bad) FILTER (side = 'target'), 0) AS BIGINT) AS target_error_rowcnt,
       concat('{', string_agg(entry, ', ' ORDER BY first_place) FILTER (side = 'source'), '}')
           AS source_row_detail,
       concat('{', string_agg(entry, ', ' ORDER BY first_place) FILTER (side = 'target'), '}')
           AS target_row_detail
FROM (SELECT DISTINCT logscan_id FROM session_lines) LEFT JOIN loaded USING (logscan_id)
GROUP BY logscan_id
