-- uses: lineage_edges
WITH RECURSIVE links (near, far) AS (
    SELECT source_table, target_table FROM lineage_edges UNION SELECT target_table, source_table FROM lineage_edges
), joined (table_name, other) AS (
    SELECT DISTINCT near, near FROM links
    UNION
    SELECT table_name, far FROM joined JOIN links ON near = other
)
SELECT table_name, min(other) AS group_name, count(*) AS group_size
FROM joined
GROUP BY table_name
