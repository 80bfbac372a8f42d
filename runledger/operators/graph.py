"""Connected components and node-to-root path aggregation for graphs of any depth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.sources.storage import materialize, new_work_folder

# Nodes that point to the same ancestor are spread over this many salt buckets to limit join skew.
SALT_BUCKETS = 256


def connected_components(edges: DataFrame, stars: bool = False) -> DataFrame:
    """Assign a component ``label`` to each ``node`` in the ``source`` and ``target`` columns.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to its
    neighbour with the smallest hash, so the graph shrinks by a constant factor per iteration
    regardless of depth. Each iteration writes its results to Parquet. This truncates the lineage
    and lets Spark broadcast the label mapping when it is small, or split the skewed partition of a
    high-degree node when it is not.

    Set ``stars`` if the edges mostly form stars centred on their smallest node. The first iteration
    then orders by node value instead of hash, which contracts each star in one step.
    """
    spark = edges.sparkSession
    work_dir = new_work_folder(spark, "components")
    source, target = F.col("source"), F.col("target")

    active_edges = edges.select(source, target).where(source != target)
    mappings = []
    while not active_edges.isEmpty():
        step = len(mappings)
        order_by_node = stars and step == 0
        sort_keys = [
            F.struct(
                F.lit(0) if order_by_node else F.xxhash64(F.lit(step), endpoint),
                endpoint.alias("node"),
            )
            for endpoint in (source, target)
        ]
        mapping = (
            active_edges.withColumn("node", F.explode(F.array(source, target)))
            .groupBy("node")
            .agg(F.min(F.least(*sort_keys))["node"].alias("label"))
        )
        mapping.write.parquet(f"{work_dir}/moves-{step}")
        mapping = spark.read.schema(mapping.schema).parquet(f"{work_dir}/moves-{step}")
        mappings.append(mapping)

        active_edges = (
            active_edges.join(mapping.toDF("source", "source_label"), "source")
            .join(mapping.toDF("target", "target_label"), "target")
            .select(
                F.col("source_label").alias("source"),
                F.col("target_label").alias("target"),
            )
            .where(source != target)
            .distinct()
        )
        active_edges.write.parquet(f"{work_dir}/links-{step}")
        active_edges = spark.read.schema(active_edges.schema).parquet(
            f"{work_dir}/links-{step}"
        )

    # Compose the mappings in reverse, so each join is only as large as that iteration's graph.
    nodes = edges.select(F.explode(F.array(source, target)).alias("node")).distinct()
    labels, *earlier_mappings = reversed(
        [nodes.withColumn("label", F.col("node")), *mappings]
    )
    for mapping in earlier_mappings:
        labels = mapping.join(
            labels.toDF("label", "final_label"), "label", "left"
        ).select("node", F.coalesce("final_label", "label").alias("label"))
    labels.write.parquet(f"{work_dir}/labels")
    return spark.read.schema(labels.schema).parquet(f"{work_dir}/labels")


def trace_to_roots(
    nodes: DataFrame, sums: Sequence[str] = (), maxima: Sequence[str] = ()
) -> DataFrame:
    """Find the ``root`` of each ``node`` by following ``parent``, which is null for roots.

    Columns in ``sums`` and ``maxima`` are aggregated over the path, including both endpoints. Other
    columns are unchanged. Every parent must exist as a node, and the graph must be acyclic.

    Uses pointer jumping: each node merges in its parent's aggregates and then points to its
    grandparent, doubling the distance covered per iteration. Most nodes soon point to a few
    ancestors, so the join is salted to limit skew.
    """
    parent, ancestor = F.col("parent"), F.col("ahead")
    updates = {name: F.col(name) + ancestor[name] for name in sums}
    updates |= {name: F.greatest(name, ancestor[name]) for name in maxima}
    updates |= {"parent": ancestor["parent"], "root": ancestor["root"]}

    paths = materialize(nodes.withColumn("root", F.col("node")), "paths")
    resolved = paths.where(parent.isNull())
    while not (unresolved := paths.where(parent.isNotNull())).isEmpty():
        ancestors = resolved.unionByName(unresolved).select(
            F.col("node").alias("parent"), F.struct(*updates).alias("ahead")
        )
        salted = unresolved.withColumn(
            "salt", F.pmod(F.hash("node"), F.lit(SALT_BUCKETS))
        )
        salted_ancestors = (
            salted.select(parent, "salt").distinct().join(ancestors, "parent")
        )
        updated = salted.join(salted_ancestors, ["parent", "salt"]).withColumns(updates)
        paths = materialize(updated.select(paths.columns), "paths")
        resolved = resolved.unionByName(paths.where(parent.isNull()))
    return resolved.drop("parent")
