"""Merkle manifests: a root hash for a whole dataset and a compact inclusion proof for each row.

Rows are the leaves of one tree per source, and the roots of those trees (subroots) are the leaves
of a top tree. Each source can be verified independently, and adding one changes no other subroot.

Nodes store no pointers. Each is labelled with the interval ``[first, stop)`` of the leaf ranks
that it covers, and these labels fully determine the tree structure:

- A node's ancestor at a level is the node whose interval contains its own. Intervals at level l
  start at multiples of ``fan_out ** l``, so the range join reduces to an equi-join on a bucket.
- Its siblings are the children that cover the rest of the parent's interval.

Proofs are propagated from the root down, level by level. Each join matches a node with at most
``fan_out`` children, so no task has to process an entire source, however large.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.operators.ordered import with_running_values
from runledger.sources.storage import materialize, new_work_folder

FAN_OUT = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# One step per level, from the leaf up: the sibling hashes to the left and right of the path.
PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"

_NODE_COLUMNS = ["tree", "first", "stop", "hash"]


@dataclass(frozen=True)
class Manifest:
    """Metadata for a stored manifest: its path, hashed columns, tree shape and ``root`` hash."""

    path: str
    columns: list[str]
    fan_out: int
    n_leaves: int
    source_levels: int
    top_levels: int
    root: str | None


def leaf_hash(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Return a row's SHA-256. Values are prefixed with their byte length to avoid ambiguity."""
    values = [F.col(name).cast("string") for name in columns]
    fields = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf hash and its proof, without needing the dataset."""

    def hash_parent(child_hash: Column, step: Column) -> Column:
        return F.sha2(F.concat_ws("", step["left"], child_hash, step["right"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def build_manifest(
    documents: DataFrame,
    path: str | None = None,
    columns: Sequence[str] = LEAF_COLUMNS,
    fan_out: int = FAN_OUT,
) -> Manifest:
    """Hash the ``columns`` of every row and write the resulting Merkle trees to a new path.

    Leaves are sorted by ``doc_id`` within a source, and sources in byte order. Each group of up to
    ``fan_out`` consecutive nodes is hashed into a parent until a single node remains.

    The text is read once and never shuffled, so long texts add no shuffle cost. Null and empty
    values hash differently. Null sources and ids sort first, ties on id are broken by leaf hash,
    and each duplicate row gets its own leaf. Other columns are ignored. Empty input has no root.
    """
    if fan_out < 2:
        raise ValueError(f"A node needs room for at least two children, not {fan_out}.")
    spark = documents.sparkSession
    path = path or new_work_folder(spark, "manifest")

    # Wrapping the source in a struct makes it a null-safe key. The row number only breaks ties.
    hashed = documents.select(
        F.struct("source").alias("tree"),
        "doc_id",
        leaf_hash(columns).alias("hash"),
        F.monotonically_increasing_id().alias("number"),
    )
    leaves = _rank_leaves(
        materialize(hashed, "leaves"), ["doc_id", "hash", "number"]
    ).drop("number")
    n_leaves, source_levels = _write_tree_levels(leaves, f"{path}/sources", fan_out)

    subroots = _read_roots(spark, f"{path}/sources", source_levels).select(
        F.lit(0).alias("tree"),
        F.col("tree").alias("source"),
        "hash",
        F.col("level").alias("source_level"),
        F.col("stop").alias("n_leaves"),
    )
    _, top_levels = _write_tree_levels(
        _rank_leaves(subroots, ["source"]), f"{path}/top", fan_out
    )

    root_row = _read_roots(spark, f"{path}/top", top_levels).first()
    manifest = Manifest(
        path,
        list(columns),
        fan_out,
        n_leaves,
        source_levels,
        top_levels,
        root_row and root_row["hash"],
    )
    # Write the summary last as a commit marker, so any readable manifest is complete.
    summary = {
        name: F.lit(value) for name, value in asdict(manifest).items() if name != "path"
    }
    summary["root"] = summary["root"].cast("string")
    spark.range(1, numPartitions=1).withColumns(summary).drop("id").write.parquet(
        f"{path}/summary"
    )
    return manifest


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load the manifest that ``build_manifest`` wrote to ``path``."""
    return Manifest(path, **spark.read.parquet(f"{path}/summary").first().asDict())


def build_inclusion_proofs(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Return each leaf's ``doc_id``, ``source``, ``leaf``, ``subroot`` and full ``proof``."""
    leaves = spark.read.parquet(f"{manifest.path}/sources/level-0")
    return _with_proofs(leaves, manifest).select(
        "doc_id", "tree.source", F.col("hash").alias("leaf"), "subroot", "proof"
    )


def verify_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify all or some of a dataset's rows against the manifest's root hash.

    Each row is rehashed and matched to a leaf by hash, falling back to its id if that is unique.
    Returns ``doc_id``, the matched ``leaf`` with its ``subroot`` and ``proof``, the ``folded_root``
    computed from the new hash and that proof, and ``verified`` (whether it equals the stored root).

    Output has one row per input row, including duplicates. Rows missing from the manifest, and
    modified rows with a null or non-unique id, get null leaf columns and fail verification. Values
    are hashed as in ``build_manifest``. Other columns are ignored. Empty input gives empty output.
    """
    leaves = documents.sparkSession.read.parquet(f"{manifest.path}/sources/level-0")
    label = F.struct(*_NODE_COLUMNS)

    # Index leaves by both hash and id. They can share a key column, as only hashes have 64 digits.
    lookup_keys = F.explode(F.array("hash", F.col("doc_id").cast("string")))
    leaf_index = materialize(
        leaves.select(lookup_keys.alias("name"), label.alias("label"))
        .groupBy("name")
        .agg(F.min("label").alias("label"), F.count("*").alias("uses"))
        .where((F.col("name") == F.col("label.hash")) | (F.col("uses") == 1))
        .drop("uses"),
        "leaf-directory",
    )
    hashed = documents.select("doc_id", leaf_hash(manifest.columns).alias("presented"))
    joined = materialize(
        hashed.join(leaf_index.toDF("presented", "equal"), "presented", "left")
        .withColumn("name", F.coalesce(F.col("doc_id").cast("string"), "presented"))
        .join(leaf_index, "name", "left")
        .select("doc_id", "presented", F.coalesce("equal", "label").alias("label")),
        "claims",
    )

    is_matched = F.col("label").isNotNull()
    matched = joined.where(is_matched).select("doc_id", "presented", "label.*")
    root_matches = F.col("folded_root") == F.lit(manifest.root).cast("string")
    return (
        _with_proofs(matched, manifest)
        .withColumn(
            "folded_root", compute_root_from_proof(F.col("presented"), F.col("proof"))
        )
        .select(
            "doc_id", F.col("hash").alias("leaf"), "subroot", "proof", "folded_root"
        )
        .unionByName(
            joined.where(~is_matched).select("doc_id"), allowMissingColumns=True
        )
        .withColumn("verified", F.coalesce(root_matches, F.lit(False)))
    )


def compare_manifests(
    spark: SparkSession, before: Manifest, after: Manifest
) -> DataFrame:
    """Diff two versions of a dataset using only their manifests.

    Unlike inclusion proofs, this also detects deleted rows. Returns each ``source`` and ``doc_id``
    that differs, with its ``removed_rows`` and ``added_rows`` counts and the ``change`` type:
    ``removed``, ``added`` or, if both, ``changed``. Only leaves under nodes that differ between
    the manifests are compared.

    Null sources and ids are ordinary keys, and duplicate rows count individually. A row that moves
    between sources is removed from one and added to the other. Either manifest may be empty.
    """
    if (before.columns, before.fan_out) != (after.columns, after.fan_out):
        raise ValueError(
            "Only manifests of the same columns and fan-out can be compared."
        )
    bucket = _bucket_index(1, before.fan_out).alias("bucket")
    row_delta = F.col("surplus")
    nodes = _read_lowest_nodes(spark, before).unionByName(
        _read_lowest_nodes(spark, after)
    )
    changed_nodes = (
        nodes.groupBy("tree", bucket, "hash").count().where(F.col("count") == 1)
    )
    changed_buckets = materialize(
        changed_nodes.select("tree", "bucket"), "differing-runs"
    )

    old_leaves, new_leaves = (
        spark.read.parquet(f"{manifest.path}/sources/level-0")
        .select("tree", bucket, "doc_id", "hash", F.lit(sign).alias("surplus"))
        .join(changed_buckets, ["tree", "bucket"], "left_semi")
        for manifest, sign in ((before, -1), (after, 1))
    )
    removed, added = (
        F.sum(F.greatest(delta, F.lit(0))) for delta in (-row_delta, row_delta)
    )
    change_type = (
        F.when(added == 0, "removed").when(removed == 0, "added").otherwise("changed")
    )
    return (
        old_leaves.unionByName(new_leaves)
        .groupBy(F.col("tree.source").alias("source"), "doc_id", "hash")
        .agg(F.sum(row_delta).alias("surplus"))
        .where(row_delta != 0)
        .groupBy("source", "doc_id")
        .agg(
            removed.alias("removed_rows"),
            added.alias("added_rows"),
            change_type.alias("change"),
        )
    )


def _read_lowest_nodes(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Read the level-1 nodes, plus the leaves of single-row sources, which have no parent."""
    subroots = spark.read.parquet(f"{manifest.path}/top/level-0")
    nodes = subroots.where(F.col("source_level") == 0).select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("first"), "hash"
    )
    if manifest.source_levels:
        parents = spark.read.parquet(f"{manifest.path}/sources/level-1")
        nodes = nodes.unionByName(parents.select(nodes.columns))
    return nodes


def _rank_leaves(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Label each leaf with the interval ``[rank, rank + 1)``, ranking within its ``tree``."""
    ranked = with_running_values(leaves, ["tree"], order_by, sums={"stop": F.lit(1)})
    return ranked.withColumn("first", F.col("stop") - 1)


def _bucket_index(level: int, fan_out: int) -> Column:
    """Return the index of the interval at ``level`` containing a node at or below that level."""
    return F.expr(f"first DIV {min(fan_out**level, 2**62)}")


def _write_tree_levels(leaves: DataFrame, path: str, fan_out: int) -> tuple[int, int]:
    """Write the labelled leaves and each level above them; return the leaf and level counts."""
    spark = leaves.sparkSession
    leaves.write.parquet(f"{path}/level-0")
    stored_leaves = spark.read.parquet(f"{path}/level-0")
    n_leaves, max_width = stored_leaves.agg(
        F.count("*"), F.zeroifnull(F.max("stop"))
    ).first()

    level = 0
    while fan_out**level < max_width:
        children = F.sort_array(F.collect_list(F.struct("first", "stop", "hash")))
        (
            spark.read.parquet(f"{path}/level-{level}")
            .groupBy("tree", _bucket_index(level + 1, fan_out).alias("bucket"))
            .agg(
                F.min("first").alias("first"),
                F.max("stop").alias("stop"),
                children.alias("children"),
            )
            # A single node in bucket 0 is already the root of its tree and needs no parent.
            .where((F.col("bucket") > 0) | (F.size("children") > 1))
            .withColumn("hash", F.sha2(F.array_join("children.hash", ""), 256))
            .select(*_NODE_COLUMNS, "children")
            .write.parquet(f"{path}/level-{level + 1}")
        )
        level += 1
    return n_leaves, level


def _read_roots(spark: SparkSession, path: str, levels: int) -> DataFrame:
    """Read the label and ``level`` of each tree's root, the highest node over its first leaf."""
    leftmost_by_level = [
        spark.read.parquet(f"{path}/level-{level}")
        .where(F.col("first") == 0)
        .select(
            "tree",
            F.struct(F.lit(level).alias("level"), *_NODE_COLUMNS[1:]).alias("node"),
        )
        for level in range(levels + 1)
    ]
    leftmost = reduce(DataFrame.unionByName, leftmost_by_level)
    return (
        leftmost.groupBy("tree")
        .agg(F.max("node").alias("node"))
        .select("tree", "node.*")
    )


def _with_proofs(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``subroot`` and ``proof`` columns to rows that have a leaf label."""
    spark = leaves.sparkSession
    top_path = f"{manifest.path}/top"
    root = _read_roots(spark, top_path, manifest.top_levels)
    subroots = _propagate_proofs(
        root.withColumn("proof", F.array().cast(PROOF_TYPE)),
        spark.read.parquet(f"{top_path}/level-0"),
        top_path,
        manifest.top_levels,
        manifest.fan_out,
    ).select(
        F.col("source").alias("tree"),
        F.col("source_level").alias("level"),
        F.lit(0).cast("long").alias("first"),
        F.col("n_leaves").alias("stop"),
        "hash",
        "proof",
    )
    return _propagate_proofs(
        materialize(subroots, "subroots"),
        leaves,
        f"{manifest.path}/sources",
        manifest.source_levels,
        manifest.fan_out,
    ).withColumnRenamed("tree_root", "subroot")


def _propagate_proofs(
    roots: DataFrame, leaves: DataFrame, path: str, levels: int, fan_out: int
) -> DataFrame:
    """Add each leaf's ``tree_root`` and ``proof``: its path to that root, then the root's proof."""
    spark = leaves.sparkSession
    first = F.col("first")
    stop = F.col("stop")
    parent = F.col("parent")
    step = F.struct(
        F.filter(parent["children"], lambda child: child["stop"] <= first)[
            "hash"
        ].alias("left"),
        F.filter(parent["children"], lambda child: child["first"] >= stop)[
            "hash"
        ].alias("right"),
    )
    # A root acts as its own parent with null children, so it adds no proof step.
    steps = F.when(parent["children"].isNotNull(), F.array(step)).otherwise(F.array())
    null_children = F.lit(None).cast(
        "array<struct<first: long, stop: long, hash: string>>"
    )
    roots = roots.withColumns({"tree_root": F.col("hash"), "children": null_children})
    parent_columns = ["first", "stop", "children", "tree_root", "proof"]

    frontier = roots.limit(0)
    for level in reversed(range(levels + 1)):
        bucket = _bucket_index(level + 1, fan_out)
        parents = (
            frontier.select("tree", *parent_columns)
            .unionByName(
                roots.where(F.col("level") == level).select("tree", *parent_columns)
            )
            .select(
                "tree",
                bucket.alias("bucket"),
                F.struct(*parent_columns).alias("parent"),
            )
        )
        nodes = spark.read.parquet(f"{path}/level-{level}") if level else leaves
        frontier = (
            nodes.withColumn("bucket", bucket)
            .join(parents, ["tree", "bucket"])
            .where((parent["first"] <= first) & (stop <= parent["stop"]))
            .select(
                *nodes.columns,
                "parent.tree_root",
                F.concat(steps, parent["proof"]).alias("proof"),
            )
        )
    return frontier
