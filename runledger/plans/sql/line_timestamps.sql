-- uses: raw_lines
WITH attempts AS (
    SELECT *, [
        try_strptime(regexp_extract(line, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}'), '%Y-%m-%d %H:%M:%S.%g'),
        try_strptime(regexp_extract(line, '\d\d-[A-Za-z]{3}-\d{4} \d\d:\d\d:\d\d\.\d{3}'), '%d-%b-%Y %H:%M:%S.%g'),
        try_strptime(regexp_extract(line, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z?'), '%Y-%m-%dT%H:%M:%S.%gZ'),
        try_strptime(regexp_extract(line, '\d\d-[a-z]{3}-\d{4} \d\d:\d\d:\d\d\.\d{3}'), '%d-%b-%Y %H:%M:%S.%g'),
        modified_at
    ] AS times,
    list_position([year(shown) > 0 FOR shown IN times], true) AS chosen
    FROM raw_lines
    WHERE regexp_matches(file_path, '\.(log|txt)$')
)
SELECT file_path, line_number, times[chosen] AS line_ts,
       ['iso', 'day_month', 'iso_z', 'day_month', 'fallback'][chosen] AS ts_source
FROM attempts
