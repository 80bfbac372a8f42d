"""Table-level lineage and failure propagation across all tools.

Every audited run adds an edge from each of its source tables to each of its target tables.

The graph jobs iterate until convergence, regardless of graph depth. Each iteration roughly doubles
the distance covered, so long chains need few iterations. Each iteration's result is materialized,
which truncates the query plan. It also helps the joins, since high-degree nodes (hubs) are common:
with accurate sizes for both sides, Spark broadcasts a small side or splits a skewed partition.
The reload order job uses sort-merge join hints instead. Its tables compress so well that millions
of rows look small enough to broadcast, which would send a table through the driver every iteration.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.json_text import parse_string_array
from runledger.operators.graph import connected_components, trace_to_roots
from runledger.operators.ordered import with_running_values
from runledger.schemas import FAILED_CODE
from runledger.sources.storage import new_work_folder
from runledger.sources.tables import Dataset, read_table

# Upstream origins kept per node, and how many of the top ones become shortcut edges per iteration.
# These bound the work per node and affect only speed; any values >= 1 give the same results.
MAX_ORIGINS_PER_NODE = 32
SHORTCUT_ROUNDS = 6

# Number of salt buckets used to spread the paths through a hub across tasks.
NUM_SALTS = 64


def with_table_arrays(runs: DataFrame) -> DataFrame:
    """Add the arrays ``sources`` and ``targets``: each run's distinct, non-empty table names.

    Unnest them with ``explode_outer``. With ``explode``, Spark infers a filter that reparses them.
    """
    return runs.withColumns(
        {
            "sources": F.array_except(
                parse_string_array(F.col("source_name")), F.lit([""])
            ),
            "targets": F.array_except(
                parse_string_array(F.col("target_name")), F.lit([""])
            ),
        }
    )


def build_lineage_edges(audit: DataFrame) -> DataFrame:
    """Return one row per ``source`` to ``target`` edge, with its run statistics.

    A task uses the same tables on every run, so runs are pre-aggregated before names are parsed.
    """
    is_failed = F.col("run_status_code") == FAILED_CODE
    run_stats = audit.groupBy("source_name", "target_name", "task_name").agg(
        F.count("*").alias("runs"),
        F.count_if(is_failed).alias("failed_runs"),
        F.max(F.when(~is_failed, F.col("session_end_ts"))).alias("last_success_ts"),
    )
    return (
        with_table_arrays(run_stats)
        .withColumn("source", F.explode_outer("sources"))
        .withColumn("target", F.explode_outer("targets"))
        .dropna(subset=["source", "target"])
        .groupBy("source", "target")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("failed_runs").alias("failed_runs"),
            F.count_distinct("task_name").alias("tasks"),
            F.max("last_success_ts").alias("last_success_ts"),
        )
    )


def lineage_edges(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return table lineage edges with run, failure and task counts and the last success time."""
    audit = read_table(spark, data_dir, "audit_records")
    column_mapping = {"source": "source_table", "target": "target_table"}
    return build_lineage_edges(audit).withColumnsRenamed(column_mapping)


def user_table_access(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Summarize reads and writes per user and table. Usernames are lowercased, as in flat logs."""
    audit = read_table(spark, data_dir, "audit_records")

    run_stats = audit.groupBy(
        F.lower("username").alias("username"), "source_name", "target_name"
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("run_status_code") == FAILED_CODE).alias("failed_runs"),
        F.min("session_start_ts").alias("first_start"),
        F.max("session_start_ts").alias("last_start"),
    )
    unpivoted_tables = F.stack(
        F.lit(2), F.lit("source"), "sources", F.lit("target"), "targets"
    )
    return (
        with_table_arrays(run_stats)
        .select("*", unpivoted_tables.alias("side", "tables"))
        .withColumn("table_name", F.explode("tables"))
        .groupBy("username", "side", "table_name")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("failed_runs").alias("failed_runs"),
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
        )
    )


def unread_tables(
    spark: SparkSession, data_dir: Dataset, idle_days: int = 7
) -> DataFrame:
    """Find loaded tables never read by a run, or last read over ``idle_days`` before the last load.

    Each is either a final output that users query directly, or a load that could be disabled.
    """
    audit = read_table(spark, data_dir, "audit_records")
    is_load = F.col("is_load")
    last_day = F.col("last_day")

    run_stats = audit.groupBy("source_name", "target_name").agg(
        F.count("*").alias("runs"),
        F.to_date(F.max(F.coalesce("session_start_ts", "lastupdated"))).alias(
            "last_day"
        ),
    )
    unpivoted_tables = F.stack(
        F.lit(2), F.lit(False), "sources", F.lit(True), "targets"
    )
    days_unread = F.datediff("last_load_day", "last_read_day")
    return (
        with_table_arrays(run_stats)
        .select("runs", "last_day", unpivoted_tables.alias("is_load", "tables"))
        .withColumn("table_name", F.explode("tables"))
        .groupBy("table_name")
        .agg(
            F.sum(F.when(is_load, F.col("runs"))).alias("loads"),
            F.max(F.when(is_load, last_day)).alias("last_load_day"),
            F.max(F.when(~is_load, last_day)).alias("last_read_day"),
        )
        .where(F.col("loads").isNotNull())
        .where(F.col("last_read_day").isNull() | (days_unread > idle_days))
    )


# Table lineage graph


def lineage_downstream(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return each table's downstream tables and shortest-path ``hops``, for impact analysis.

    Computes the transitive closure by path doubling: given all shortest paths of up to d hops,
    those of up to 2d hops consist of a path of exactly d hops followed by a known path.
    """
    audit = read_table(spark, data_dir, "audit_records")
    work_dir = new_work_folder(spark, "downstream")
    not_self_loop = F.col("source") != F.col("target")

    edges = build_lineage_edges(audit).where(not_self_loop).select("source", "target")
    edges.withColumn("hops", F.lit(1)).write.parquet(f"{work_dir}/up-to-1")
    reader = spark.read.schema("source string, target string, hops int")
    known_paths = frontier = reader.parquet(f"{work_dir}/up-to-1")

    max_hops = 1
    while not frontier.isEmpty():
        new_paths = (
            extend_paths(frontier, known_paths)
            .where(not_self_loop)
            .groupBy("source", "target")
            .agg((F.min("hops") + max_hops).alias("hops"))
            .join(known_paths, ["source", "target"], "left_anti")
        )
        max_hops *= 2
        new_paths.write.parquet(f"{work_dir}/up-to-{max_hops}")
        new_paths = reader.parquet(f"{work_dir}/up-to-{max_hops}")
        known_paths = known_paths.unionByName(new_paths)
        frontier = new_paths.where(F.col("hops") == max_hops)
    return known_paths.toDF("table_name", "downstream_table", "hops")


def extend_paths(left_paths: DataFrame, right_paths: DataFrame) -> DataFrame:
    """Join paths end to start, keeping the left ``source`` and the right ``target`` and ``hops``.

    A hub has few input rows but a large join output, which Spark's skew join handling cannot
    detect. The left side is therefore salted, and the right side is replicated to the salts in use.
    """
    salt = F.pmod(F.xxhash64("source"), F.lit(NUM_SALTS)).alias("salt")
    incoming = left_paths.select("source", F.col("target").alias("via"), salt)
    salts_in_use = incoming.select("via", "salt").distinct()
    outgoing = right_paths.withColumnRenamed("source", "via").join(salts_in_use, "via")
    return incoming.join(outgoing, ["via", "salt"]).select("source", "target", "hops")


def lineage_groups(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Group tables into connected components, each named after its alphabetically first table.

    No data flows between groups, so each can be migrated or reloaded independently.
    """
    audit = read_table(spark, data_dir, "audit_records")
    work_dir = new_work_folder(spark, "groups")

    edges = build_lineage_edges(audit).select("source", "target")
    edges.write.parquet(f"{work_dir}/flows")
    labels = connected_components(
        spark.read.schema(edges.schema).parquet(f"{work_dir}/flows")
    )

    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return labels.join(groups.checkpoint(), "label").select(
        F.col("node").alias("table_name"), "group_name", "group_size"
    )


def lineage_reload_order(
    spark: SparkSession, data_dir: Dataset, memory: int = MAX_ORIGINS_PER_NODE
) -> DataFrame:
    """Assign each table a topological level (``wave``) that orders a full reload.

    Each strongly connected component is collapsed into one unit, whose wave is the length of the
    longest path into it in the resulting DAG. ``memory`` caps the upstream origins kept per node.
    """
    audit = read_table(spark, data_dir, "audit_records")
    work_dir = new_work_folder(spark, "reload-order")
    source, target = F.col("source"), F.col("target")

    edges = build_lineage_edges(audit).select("source", "target")
    edges.write.parquet(f"{work_dir}/flows")
    edges = spark.read.schema(edges.schema).parquet(f"{work_dir}/flows")
    labels = _label_strongly_connected_components(edges, memory)

    dag_edges = (
        edges.join(labels.toDF("source", "source_label").hint("merge"), "source")
        .join(labels.toDF("target", "target_label").hint("merge"), "target")
        .select(
            F.col("source_label").alias("source"), F.col("target_label").alias("target")
        )
        .where(source != target)
        .distinct()
        .withColumns({"lane": F.lit(0), "weight": F.lit(1)})
    )
    dag_edges.write.parquet(f"{work_dir}/between-units")
    dag_edges = spark.read.schema(dag_edges.schema).parquet(f"{work_dir}/between-units")
    waves = (
        _top_upstream_origins(dag_edges, memory)
        .groupBy(F.col("node").alias("label"))
        .agg(F.max("length").alias("wave"))
    )

    components = (
        labels.groupBy("label")
        .agg(F.min("node").alias("unit_name"), F.count("*").alias("tables"))
        .join(waves.hint("merge"), "label", "left")
        .checkpoint()
    )
    self_loops = edges.where(source == target).select(source.alias("node"), target)
    return (
        labels.join(components.hint("merge"), "label")
        .join(self_loops.hint("merge"), "node", "left")
        .select(
            F.col("node").alias("table_name"),
            "unit_name",
            ((F.col("tables") > 1) | target.isNotNull()).alias("in_cycle"),
            F.zeroifnull("wave").alias("wave"),
        )
    )


def _label_strongly_connected_components(edges: DataFrame, memory: int) -> DataFrame:
    """Return each ``node`` with the ``label`` of its strongly connected component.

    Each node collects its lowest-hash ancestors (lane 0) and descendants (lane 1). A node found in
    both sets becomes the component label. An edge whose endpoints have different sets cannot be on
    a cycle, so it is pruned, and the search repeats on the remaining edges. This avoids enumerating
    all pairs of nodes in a component.
    """
    spark = edges.sparkSession
    work_dir = new_work_folder(spark, "cycles")
    source, target = F.col("source"), F.col("target")
    both_directions = F.stack(
        F.lit(2), F.lit(0), source, target, F.lit(1), target, source
    )

    assignments = edges.select(
        F.explode(F.array(source, target)).alias("node")
    ).withColumn("label", F.lit(None).cast("string"))
    active_edges = edges.where(source != target)
    for iteration in count():
        if active_edges.isEmpty():
            break
        bidirectional_edges = active_edges.select(
            both_directions.alias("lane", "source", "target"), F.lit(0).alias("weight")
        )
        node_states = (
            _top_upstream_origins(bidirectional_edges, memory)
            .groupBy("node", "origin")
            .agg(
                F.count("*").alias("lanes"),
                F.bit_xor(F.xxhash64("lane", "origin")).alias("sets"),
            )
            .groupBy("node")
            .agg(
                F.min(F.when(F.col("lanes") == 2, F.col("origin"))).alias("label"),
                F.bit_xor("sets").alias("sets"),
            )
        )
        node_states.write.parquet(f"{work_dir}/verdicts-{iteration}")
        node_states = spark.read.schema(node_states.schema).parquet(
            f"{work_dir}/verdicts-{iteration}"
        )
        assignments = assignments.unionByName(node_states.drop("sets"))

        unlabeled = node_states.where(F.col("label").isNull()).select("node", "sets")
        next_edges = (
            active_edges.join(unlabeled.toDF("source", "sets").hint("merge"), "source")
            .join(unlabeled.toDF("target", "sets").hint("merge"), ["target", "sets"])
            .select(source, target)
        )
        next_edges.write.parquet(f"{work_dir}/edges-{iteration}")
        active_edges = spark.read.schema(next_edges.schema).parquet(
            f"{work_dir}/edges-{iteration}"
        )

    labels = assignments.groupBy("node").agg(
        F.coalesce(F.min("label"), "node").alias("label")
    )
    labels.write.parquet(f"{work_dir}/labels")
    return spark.read.schema(labels.schema).parquet(f"{work_dir}/labels")


def _top_upstream_origins(edges: DataFrame, memory: int) -> DataFrame:
    """Return the top ``memory`` upstream ``origin`` nodes per ``lane`` and ``node``.

    Origins are ranked by longest path ``length`` (the sum of ``weight``), then by lowest hash.
    Updates propagate along the original edges, which makes the result exact, and along shortcut
    edges built from known paths, which speeds up convergence.
    """
    spark = edges.sparkSession
    work_dir = new_work_folder(spark, "origins")
    is_updated = F.col("is_news")
    rank_window = Window.partitionBy("lane", "node").orderBy(
        F.desc("length"), F.xxhash64("origin"), "origin"
    )

    # Initialize each node's origins with itself and its direct predecessors.
    nodes = edges.select("lane", F.explode(F.array("source", "target")).alias("node"))
    edge_paths = edges.withColumnsRenamed(
        {"source": "origin", "target": "node", "weight": "length"}
    )
    paths = (
        nodes.withColumns({"origin": F.col("node"), "length": F.lit(0)})
        .unionByName(edge_paths)
        .withColumn("is_news", F.lit(True))
    )
    for iteration in count():
        max_length = F.max("length")
        previous_max = F.max(F.when(~is_updated, F.col("length")))
        top_paths = (
            paths.groupBy("lane", "node", "origin")
            .agg(
                max_length.alias("length"),
                (~max_length.eqNullSafe(previous_max)).alias("is_news"),
            )
            .withColumn("rank", F.row_number().over(rank_window))
            .where(F.col("rank") <= memory)
        )
        top_paths.write.parquet(f"{work_dir}/pass-{iteration}")
        top_paths = spark.read.schema(top_paths.schema).parquet(
            f"{work_dir}/pass-{iteration}"
        )
        if top_paths.where(is_updated).isEmpty():
            return top_paths

        shortcuts = top_paths.where(
            (F.col("origin") != F.col("node")) & (F.col("rank") <= SHORTCUT_ROUNDS)
        )
        augmented_edges = edges.withColumn("new_route", F.lit(False)).unionByName(
            shortcuts.select(
                "lane",
                F.col("origin").alias("source"),
                F.col("node").alias("target"),
                F.col("length").alias("weight"),
                is_updated.alias("new_route"),
            )
        )
        candidates = (
            augmented_edges.join(
                top_paths.withColumnRenamed("node", "source").hint("merge"),
                ["lane", "source"],
            )
            .where(is_updated | F.col("new_route"))
            .select(
                "lane",
                F.col("target").alias("node"),
                "origin",
                (F.col("length") + F.col("weight")).alias("length"),
                F.lit(True).alias("is_news"),
            )
        )
        paths = (
            top_paths.drop("rank")
            .withColumn("is_news", F.lit(False))
            .unionByName(candidates)
        )


# Run dependencies and failure propagation


def find_latest_upstream_loads(audit: DataFrame, readers: DataFrame) -> DataFrame:
    """For each run in ``readers``, find the latest load of each source table before its start.

    This is an as-of join. Reads and writes are merged into one timeline per table, which avoids
    joining every read to every write. Reads sort first on timestamp ties, because a load must end
    strictly before the read starts.
    """
    start = F.col("session_start_ts")
    end = F.col("session_end_ts")
    is_failed = F.col("run_status_code") == FAILED_CODE
    reads = with_table_arrays(readers.where(end >= start)).select(
        F.explode_outer("sources").alias("table_name"),
        start.alias("time"),
        F.lit(False).alias("is_write"),
        "logscan_id",
        "run_status",
    )
    writes = with_table_arrays(audit.where(end >= start)).select(
        F.explode_outer("targets").alias("table_name"),
        end.alias("time"),
        F.lit(True).alias("is_write"),
        "logscan_id",
        is_failed.alias("failed"),
    )
    timeline = with_running_values(
        reads.unionByName(writes, allowMissingColumns=True).dropna(
            subset=["table_name"]
        ),
        ["table_name"],
        ["time", "is_write", "logscan_id"],
        latest={
            "writer": F.when(
                F.col("is_write"), F.struct("time", "logscan_id", "failed")
            )
        },
    )
    return timeline.where(~F.col("is_write") & F.col("writer").isNotNull()).select(
        "logscan_id",
        "table_name",
        "run_status",
        F.col("writer.logscan_id").alias("writer_id"),
        F.col("writer.time").alias("writer_end_ts"),
        F.col("writer.failed").alias("writer_failed"),
    )


def _build_dependency_forest(runs: DataFrame, upstream_loads: DataFrame) -> DataFrame:
    """Build a forest with each run as a ``node`` and its last-ending upstream load as ``parent``."""
    latest_writer = F.max_by("writer_id", F.struct("writer_end_ts", "writer_id")).alias(
        "parent"
    )
    parents = upstream_loads.groupBy("logscan_id").agg(latest_writer)
    return runs.join(parents, "logscan_id", "left").withColumnRenamed(
        "logscan_id", "node"
    )


def upstream_failure_exposure(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Find runs that read a table whose latest load had failed, regardless of their own status."""
    audit = read_table(spark, data_dir, "audit_records")
    return (
        find_latest_upstream_loads(audit, readers=audit)
        .where(F.col("writer_failed"))
        .drop("writer_failed")
    )


def failure_root_causes(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Trace each failed run to its root cause by following the latest failed upstream load."""
    audit = read_table(spark, data_dir, "audit_records")
    failures = audit.where(F.col("run_status_code") == FAILED_CODE)
    failed_loads = find_latest_upstream_loads(audit, readers=failures).where(
        F.col("writer_failed")
    )

    parent = F.col("parent")
    forest = _build_dependency_forest(failures, failed_loads).select(
        "node",
        parent,
        parent.alias("parent_id"),
        parent.isNotNull().cast("int").alias("depth"),
    )
    paths = trace_to_roots(forest, sums=["depth"])
    cascade_sizes = (
        paths.groupBy("root").agg(F.count("*").alias("cascade_size")).checkpoint()
    )
    return paths.join(cascade_sizes, "root").select(
        F.col("node").alias("logscan_id"),
        "parent_id",
        F.col("root").alias("root_id"),
        "depth",
        "cascade_size",
    )


def track_flows_across_tools(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Group dependent runs into flows and report their failures, duration and critical path.

    A run's parent is the latest load of any of its sources before it started. A flow is a root run
    and all its descendants. The critical path leads from the root to the run that ended last:
    ``elapsed_seconds`` minus ``working_seconds`` is the wait time between tools, and ``slowest_id``
    is the run to optimize first. Only runs with valid start and end times are included.
    """
    audit = read_table(spark, data_dir, "audit_records")
    start = F.col("session_start_ts")
    end = F.col("session_end_ts")
    duration_seconds = (end - start).cast("long")
    timed_runs = audit.where(end >= start)

    runs = _build_dependency_forest(
        timed_runs, find_latest_upstream_loads(timed_runs, readers=timed_runs)
    ).select(
        "node",
        "parent",
        start,
        end,
        F.upper("system_type").alias("system"),
        (F.col("run_status_code") == FAILED_CODE).alias("failed"),
        F.lit(1).cast("long").alias("path_runs"),
        duration_seconds.alias("working_seconds"),
        F.struct(duration_seconds.alias("seconds"), "node").alias("slowest"),
    )
    paths = trace_to_roots(
        runs, sums=["path_runs", "working_seconds"], maxima=["slowest"]
    )
    # A run starts after its parent ends, so the root has the earliest start time in its flow.
    flows = paths.groupBy(F.col("root").alias("origin_id")).agg(
        F.count("*").alias("runs"),
        F.count_if("failed").alias("failed_runs"),
        F.count_distinct("system").alias("systems"),
        F.min(start).alias("began"),
        F.max(F.struct(end, "node", "path_runs", "working_seconds", "slowest")).alias(
            "last"
        ),
    )
    return flows.select(
        "origin_id",
        "runs",
        "failed_runs",
        "systems",
        F.col("last.node").alias("last_id"),
        (F.col("last.session_end_ts") - F.col("began"))
        .cast("long")
        .alias("elapsed_seconds"),
        "last.path_runs",
        "last.working_seconds",
        F.col("last.slowest.node").alias("slowest_id"),
    )
