-- uses: session_lines
WITH labels (side, pattern) AS (
    VALUES ('source', 'importing source definition:\s*([^\s.]+)'),
           ('source', 'source:[\t-\r\x85\pZ]*(.*)'),
           ('target', 'importing target definition:\s*([^\s.]+)'),
           ('target', 'target:[\t-\r\x85\pZ]*(.*)')
)
SELECT DISTINCT logscan_id, side,
       lower(split_part(
           upper(replace(trim(regexp_extract(lowered, pattern, 1), ' .'), 'ß', 'ss')), '_OPT_', 1
       )) AS table_name
FROM session_lines JOIN labels ON contains(lowered, side)
WHERE NOT structured AND if(contains(lowered, side), regexp_matches(lowered, pattern), false)
