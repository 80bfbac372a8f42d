-- uses: raw_lines
WITH marked AS (
    SELECT *,
           regexp_matches(line, '^[ \t]+at ') AS is_frame,
           starts_with(line, 'Caused by: ') AS is_cause,
           lag(line) OVER (PARTITION BY file_path ORDER BY line_number) AS previous
    FROM raw_lines
    WHERE regexp_matches(file_path, '\.(log|txt)$')
), stretches AS (
    SELECT *, line_number - row_number() OVER (PARTITION BY file_path ORDER BY line_number) AS stretch
    FROM marked
    WHERE is_frame OR is_cause
), traces AS (
    SELECT file_path, min(line_number) AS first_line, max(line_number) AS last_line,
           count(*) FILTER (is_frame) AS frames,
           first(previous ORDER BY line_number) AS headline,
           last(line[12:] ORDER BY line_number) FILTER (is_cause) AS root_cause
    FROM stretches
    GROUP BY file_path, stretch
)
SELECT * REPLACE (
    regexp_replace(headline, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS headline,
    regexp_replace(root_cause, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS root_cause
)
FROM traces
WHERE frames > 0
