-- uses: lineage_edges
WITH RECURSIVE paths (table_name, downstream_table, hops) USING KEY (table_name, downstream_table) AS (
    SELECT source_table, target_table, 1 FROM lineage_edges
    UNION ALL
    SELECT DISTINCT paths.table_name, target_table, paths.hops + 1
    FROM paths
    JOIN lineage_edges ON source_table = paths.downstream_table
    ANTI JOIN recurring.paths AS known
        ON known.table_name = paths.table_name AND known.downstream_table = target_table
)
SELECT * FROM paths WHERE table_name <> downstream_table
