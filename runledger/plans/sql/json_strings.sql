-- uses: session_errors, session_warnings, session_sources_targets, placed_statistics
-- Every text that goes into an audit record, as a pure ASCII JSON string.
WITH texts (plain) AS (
    SELECT message FROM session_errors UNION SELECT message FROM session_warnings
    UNION SELECT table_name FROM session_sources_targets UNION SELECT table_name FROM placed_statistics
)
SELECT plain, '"' || coalesce(array_to_string([
    CASE WHEN unicode(symbol) BETWEEN 32 AND 126 OR unicode(symbol) IN (8, 9, 10, 12, 13)
             THEN CAST(to_json(symbol) AS VARCHAR)[2:-2]
         WHEN unicode(symbol) < 65536 THEN printf('\u%04x', unicode(symbol))
         ELSE printf('\u%04x\u%04x', 55232 + unicode(symbol) // 1024, 56320 + unicode(symbol) % 1024)
    END
    FOR symbol IN regexp_extract_all(plain, '(?s).')
], ''), '') || '"' AS quoted
FROM texts
