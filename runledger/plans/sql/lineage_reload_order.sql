-- uses: lineage_edges
WITH RECURSIVE nodes AS (
    SELECT source_table AS table_name FROM lineage_edges UNION SELECT target_table FROM lineage_edges
), reach (origin, reached) AS (
    SELECT table_name, table_name FROM nodes
    UNION
    SELECT origin, target_table FROM reach JOIN lineage_edges ON source_table = reached
), units AS (
    SELECT there.origin AS table_name, min(there.reached) AS unit_name, count(*) AS size
    FROM reach AS there
    JOIN reach AS back ON back.origin = there.reached AND back.reached = there.origin
    GROUP BY there.origin
), unit_edges AS (
    SELECT DISTINCT upstream.unit_name AS earlier, downstream.unit_name AS later
    FROM lineage_edges
    JOIN units AS upstream ON upstream.table_name = source_table
    JOIN units AS downstream ON downstream.table_name = target_table
    WHERE earlier <> later
), depths (unit_name, depth) AS (
    SELECT DISTINCT unit_name, 0 FROM units
    UNION
    SELECT later, depth + 1 FROM depths JOIN unit_edges ON earlier = unit_name
), waves AS (
    SELECT unit_name, max(depth) AS wave FROM depths GROUP BY unit_name
)
SELECT table_name, unit_name,
       size > 1 OR table_name IN (SELECT source_table FROM lineage_edges WHERE source_table = target_table)
           AS in_cycle,
       wave
FROM units JOIN waves USING (unit_name)
