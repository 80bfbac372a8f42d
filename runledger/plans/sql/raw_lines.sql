WITH split AS (
    SELECT file_path, modified_at,
           regexp_split_to_array(regexp_replace(file_text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
    FROM log_files
    WHERE file_text <> ''
)
SELECT file_path, modified_at, generate_subscripts(lines, 1) AS line_number, unnest(lines) AS line
FROM split
