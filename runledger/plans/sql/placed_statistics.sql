-- uses: session_lines
WITH settings AS (
    SELECT *,
           CASE WHEN contains(lowered, 'source load summary') THEN 'source'
                WHEN contains(lowered, 'target load summary') THEN 'target'
           END AS new_side,
           regexp_extract_all(line, '(?i)table:\s*\[[\t-\r\x85\pZ]*(.*?)[\t-\r\x85\pZ]*\]', 1)[1]
               AS new_table,
           regexp_extract_all(line, '\[([0-9]+)\]', 1) AS numbers
    FROM session_lines
    WHERE NOT structured
)
SELECT logscan_id, line_number,
       last_value(new_side IGNORE NULLS) OVER so_far AS side,
       last_value(new_table IGNORE NULLS) OVER so_far AS table_name,
       TRY_CAST(numbers[1] AS BIGINT) AS output_rows,
       TRY_CAST(numbers[2] AS BIGINT) AS affected_rows,
       TRY_CAST(numbers[3] AS BIGINT) AS applied_rows,
       TRY_CAST(numbers[4] AS BIGINT) AS rejected_rows,
       place
FROM settings
WINDOW so_far AS (PARTITION BY logscan_id ORDER BY place)
QUALIFY contains(lowered, 'output rows') AND len(numbers) >= 4 AND side IS NOT NULL AND table_name <> ''
