"""Group near-duplicate documents with MinHash and locality-sensitive hashing (LSH).

1. Compute a signature for each shingle set using one-permutation hashing with optimal densification
   (Li, Owen and Zhang, 2012; Shrivastava, 2017). Identical sets are deduplicated into one node.
2. Hash each signature band to a bucket. Pair each bucket's smallest node with every other member
   (a star graph), so m nodes produce m - 1 candidate pairs. Verify the pairs on their full sets.
3. Star pairs miss members that are similar to each other but not to the centre. For buckets that
   still span several components, run an exact prefix filter on cross-component pairs only. Compact
   set summaries prune the false positives, leaving few pairs to compare in full.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.corpus import (
    KEY_TYPE,
    document_key,
    mix_hashes,
    compute_shingle_sets,
    shuffles_released,
    chunk_by_text_size,
)
from runledger.operators.graph import connected_components
from runledger.sources.storage import new_work_folder

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

BINS = 256

# Maximum false-negative rate for a pair at the threshold. LSH uses the longest bands that meet it.
MAX_MISS_RATE = 1e-5

# Set summary columns, one 64-bit word each. The parity bitmap, where each shingle toggles one bit,
# distinguishes small sets. The 1-bit MinHash uses a finer signature and works for any set size.
PARITY_COLUMNS = [f"flips_{i}" for i in range(16)]
MINHASH_COLUMNS = [f"minima_{i}" for i in range(32)]

# Salt frequent shingles to limit join skew: one salt bucket per this many sets, up to a maximum.
_SETS_PER_LANE = 512
_MAX_SALT_BUCKETS = 64


def rows_per_band(min_similarity: float) -> int:
    """Return the number of signature bins per LSH band, e.g. 6 (42 bands) at similarity 0.8."""
    valid_row_counts = [
        rows
        for rows in range(1, BINS + 1)
        if (1 - min_similarity**rows) ** (BINS // rows) <= MAX_MISS_RATE
    ]
    return max(valid_row_counts, default=1)


def compute_minhash_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return a row of ``BINS`` minima per ascending set of hashes, or zeros for an empty set.

    The top byte of a hash selects its bin, so each set needs only one pass. An empty bin copies the
    first non-empty bin in its probe sequence, which differs by bin but is the same for every set.
    """
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    bin_ids = (
        np.repeat(np.arange(len(shingle_sets)), sizes) * BINS
        + (hashes >> 56)
        + BINS // 2
    )
    bin_starts = np.flatnonzero(np.diff(bin_ids, prepend=-1))
    minima = np.zeros(len(shingle_sets) * BINS, np.int64)
    filled = np.zeros(len(shingle_sets) * BINS, bool)
    minima[bin_ids[bin_starts]], filled[bin_ids[bin_starts]] = hashes[bin_starts], True

    empty_bins = np.flatnonzero(~filled & np.repeat(sizes > 0, BINS))
    probe_hashes = mix_hashes(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(
        BINS, BINS
    )
    for offsets in np.argsort(probe_hashes, axis=0) - np.arange(BINS):
        if not len(empty_bins):
            break
        source_bins = empty_bins + offsets[empty_bins % BINS]
        found = filled[source_bins]
        minima[empty_bins[found]] = minima[source_bins[found]]
        empty_bins = empty_bins[~found]
    return minima.reshape(-1, BINS)


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Group documents transitively linked by a Jaccard similarity of at least ``min_similarity``.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle
    counts as one shingle. Returns ``doc_id``, its join ``key``, ``n_shingles``, ``component_id``
    (the group's smallest id), and ``kept``, which is true for exactly one row per group.

    A null or blank text has no shingles and forms its own group. Each input row yields one output
    row based on its own text, even if ids are null or duplicated. A row with a null id is kept only
    if no row in its group has an id. Long texts are not truncated and need about 25 times their
    size in task memory. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must lie above 0 and up to 1.")
    spark = documents.sparkSession
    work_dir = new_work_folder(spark, "near-duplicates")
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    band_rows = rows_per_band(min_similarity)
    texts = documents.select(document_key(documents).alias("key"), "text")

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_bands = BINS // band_rows
        for chunk in chunk_by_text_size(batches, 1 << 20):
            shingle_sets = compute_shingle_sets(chunk["text"], shingle_words)
            minima = compute_minhash_signatures(shingle_sets).view(np.uint64)
            buckets = np.arange(n_bands, dtype=np.uint64)
            for row in range(band_rows):
                buckets = mix_hashes(
                    buckets + minima[:, row * n_bands : (row + 1) * n_bands]
                )
            columns = {
                "key": chunk["key"],
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "set_digest": [
                    xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                ],
                "buckets": list(buckets.view(np.int64)),
            }
            yield pa.record_batch(columns)

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            shingle_sets = compute_shingle_sets(chunk["text"], shingle_words)
            yield pa.record_batch({"node": chunk["node"], "shingles": shingle_sets})

    with shuffles_released(spark):
        signature_schema = (
            f"key {KEY_TYPE}, n_shingles long, set_digest binary, buckets array<long>"
        )
        (
            texts.mapInArrow(compute_signatures, signature_schema)
            .withColumn("row", F.monotonically_increasing_id())
            .write.parquet(f"{work_dir}/signatures")
        )
        signatures = spark.read.parquet(f"{work_dir}/signatures")

        # Create one node per distinct shingle set, identified by the row id of its first document.
        sort_key = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key", "row")
        (
            signatures.where(F.col("n_shingles") > 0)
            .groupBy("set_digest")
            .agg(F.min(sort_key).alias("first"), F.first("buckets").alias("buckets"))
            .withColumn("node", F.col("first.row"))
            .write.parquet(f"{work_dir}/nodes")
        )
        nodes = spark.read.parquet(f"{work_dir}/nodes")

        # Materialize both sides of each join below so Spark can split skewed keys across tasks.
        node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
        centres = (
            node_buckets.groupBy("bucket")
            .agg(F.min("node").alias("centre"), F.count("*").alias("members"))
            .where(F.col("members") > 1)
            .drop("members")
            .checkpoint()
        )
        node_buckets.join(centres, "bucket").write.parquet(f"{work_dir}/members")
        members = spark.read.parquet(f"{work_dir}/members")

        (
            nodes.join(members.select("node").distinct(), "node")
            .select("first.key", "node")
            .join(texts, "key")
            .dropDuplicates(["key"])
            .mapInArrow(extract_shingles, "node long, shingles array<long>")
            .write.parquet(f"{work_dir}/sets")
        )
        shingle_sets = spark.read.parquet(f"{work_dir}/sets")

        star_pairs = (
            members.where(F.col("node") != F.col("centre"))
            .select("node", "centre")
            .distinct()
        )
        star_edges = _verify_candidate_pairs(
            star_pairs.toDF("source", "target"), shingle_sets, threshold
        )
        star_labels = connected_components(star_edges.checkpoint(), stars=True)
        star_label = F.coalesce("label", "node")

        labelled_members = members.join(star_labels, "node", "left").withColumn(
            "label", star_label
        )
        multi_label_buckets = (
            labelled_members.groupBy("bucket")
            .agg((F.min("label") != F.max("label")).alias("divided"))
            .where(F.col("divided"))
            .checkpoint()
        )
        unresolved = (
            labelled_members.join(multi_label_buckets, "bucket")
            .select("node", "label")
            .distinct()
        )
        unresolved.join(shingle_sets, "node").write.parquet(f"{work_dir}/unsettled")
        unresolved = spark.read.parquet(f"{work_dir}/unsettled")
        prefix_edges = _verify_candidate_pairs(
            _prefix_candidates(unresolved, threshold), unresolved, threshold
        )
        label_edges = prefix_edges.select("source_label", "target_label").toDF(
            "source", "target"
        )
        merged_labels = connected_components(label_edges.checkpoint())

        components = (
            nodes.join(star_labels, "node", "left")
            .withColumn("label", star_label)
            .join(merged_labels.toDF("label", "merged_label"), "label", "left")
            .select(
                "set_digest",
                "first",
                F.coalesce("merged_label", "label").alias("label"),
            )
            .checkpoint()
        )
        canonical_docs = (
            components.groupBy("label").agg(F.min("first").alias("keeper")).checkpoint()
        )
        canonical_by_set = (
            components.join(canonical_docs, "label")
            .select("set_digest", "keeper")
            .checkpoint()
        )

    return signatures.join(canonical_by_set, "set_digest", "left").select(
        "key.doc_id",
        "key",
        "n_shingles",
        F.coalesce("keeper.key.doc_id", "key.doc_id").alias("component_id"),
        (F.coalesce("keeper.row", "row") == F.col("row")).alias("kept"),
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``source``/``target`` pairs whose exact Jaccard similarity meets the threshold."""
    source_set = F.col("source_set")
    target_set = F.col("target_set")
    shingles = shingle_sets.select("node", "shingles")
    overlap = F.size(F.array_intersect(source_set, target_set))
    return (
        pairs.join(shingles.toDF("source", "source_set"), "source")
        .join(shingles.toDF("target", "target_set"), "target")
        .where(
            _meets_jaccard_threshold(
                overlap, F.size(source_set), F.size(target_set), threshold
            )
        )
        .select(pairs.columns)
    )


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Check an overlap and two set sizes against the Jaccard threshold using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap.cast("long") * (numerator + denominator)
        >= (size.cast("long") + other_size) * numerator
    )


def compute_set_summary(hashes: np.ndarray) -> np.ndarray:
    """Compute the ``PARITY_COLUMNS`` and ``MINHASH_COLUMNS`` for a set of signed 64-bit hashes."""
    n_parity_bits = 64 * len(PARITY_COLUMNS)
    n_bins = 64 * len(MINHASH_COLUMNS)
    parity_bits = np.bincount(hashes % n_parity_bits, minlength=n_parity_bits) % 2
    sorted_hashes = np.sort(hashes.view(np.uint64))
    bins, bin_starts = np.unique(
        sorted_hashes // np.uint64(2**64 // n_bins), return_index=True
    )
    minhash_bits = np.zeros(n_bins, np.int64)
    minhash_bits[bins] = sorted_hashes[bin_starts] // n_parity_bits % 2
    return np.packbits(np.concatenate([parity_bits, minhash_bits])).view(np.int64)


def _passes_summary_filter(
    summary: Column,
    group_and: Column,
    group_or: Column,
    total_size: Column,
    threshold: Fraction,
) -> Column:
    """Check whether a summary is close enough to the bits on which a group of summaries agrees.

    ``group_and`` and ``group_or`` are the bitwise AND and OR of the group's summaries.
    ``total_size`` is an upper bound on the sum of the two set sizes. The Hamming distance between
    parity bitmaps is a lower bound on the sets' symmetric difference (Sandes et al., 2020). In a
    bin filled by either set, the MinHash bits differ half as often as the full minima do
    (Li and König, 2010). The MinHash distance limit comes from Bernstein's inequality: a pair at
    the threshold exceeds it with probability at most ``MAX_MISS_RATE / 10``.
    """

    def hamming_distance(fields: list[str]) -> Column:
        closest = [
            summary[field].bitwiseOR(group_and[field]).bitwiseAND(group_or[field])
            for field in fields
        ]
        return sum(
            F.bit_count(summary[field].bitwiseXOR(bits))
            for field, bits in zip(fields, closest)
        )

    numerator, denominator = threshold.as_integer_ratio()
    n_bins = 64 * len(MINHASH_COLUMNS)
    log_term = math.log(10 / MAX_MISS_RATE)
    filled_bins = n_bins * (1 - F.exp(-total_size / float(1 + threshold) / n_bins))
    expected_distance = filled_bins * float(1 - threshold) / 2
    max_distance = (
        expected_distance
        + log_term / 3
        + F.sqrt(log_term**2 / 9 + 2 * log_term * expected_distance)
    )
    passes_parity = hamming_distance(PARITY_COLUMNS) * (
        denominator + numerator
    ) <= total_size.cast("long") * (denominator - numerator)
    return passes_parity & (hamming_distance(MINHASH_COLUMNS) <= max_distance)


def _prefix_candidates(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of nodes with different labels, including all that meet the threshold.

    With shingles ordered rarest first, the overlap of two sets starts at their first shared
    shingle, so that shingle must be in both prefixes (Xiao et al., 2008). Documents that share only
    boilerplate have too many unique shingles before it and produce no candidates.

    Texts assembled from a common pool of passages do match in the join. Among shingles that occur
    in exactly the same sets, such as those of one passage, only the first is joined. Pairs that
    also share the preceding shingle are skipped because they already matched on it. Summaries are
    compared inside the join, so the many false positives are never materialized.
    """
    size = F.col("size")
    remaining = F.col("remaining")
    n_salts = F.col("lanes")
    summary_fields = PARITY_COLUMNS + MINHASH_COLUMNS

    @F.arrow_udf(", ".join(f"{field} long" for field in summary_fields))
    def compute_summaries(shingle_sets: pa.Array) -> pa.Array:
        rows = np.array(
            [compute_set_summary(hashes.values.to_numpy()) for hashes in shingle_sets],
            np.int64,
        )
        return pa.StructArray.from_arrays(
            [*rows.reshape(-1, len(summary_fields)).T], summary_fields
        )

    postings = nodes.select(
        "node",
        "label",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    cross_label_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("uses"),
            F.bit_xor(F.xxhash64("node")).alias("holders"),
            (F.min("label") != F.max("label")).alias("crosses"),
        )
        .where(F.col("crosses"))
        .checkpoint()
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("uses"), "holders", "shingle"
    )
    prefixes = (
        postings.join(cross_label_shingles, "shingle")
        .withColumn("remaining", F.row_number().over(frequency_window))
        .withColumn("before", F.lead("holders").over(frequency_window))
        .where(_meets_jaccard_threshold(remaining, size, remaining, threshold))
        .where(~F.col("holders").eqNullSafe(F.col("before")))
        .join(
            nodes.select("node", compute_summaries("shingles").alias("summary")), "node"
        )
        .withColumn(
            "lanes",
            F.least(F.ceil(F.col("uses") / _SETS_PER_LANE), F.lit(_MAX_SALT_BUCKETS)),
        )
        .withColumn("lane", F.pmod(F.xxhash64("node"), n_salts))
        .select(
            "shingle",
            "node",
            "label",
            "size",
            "remaining",
            "before",
            "summary",
            "lane",
            n_salts,
        )
        .checkpoint()
    )

    # The overlap must cover a larger fraction of the smaller set, so that set has a shorter prefix.
    targets = prefixes.where(
        _meets_jaccard_threshold(remaining, size, size, threshold)
    ).toDF("shingle", "target", *(f"target_{name}" for name in prefixes.columns[2:]))
    target_size = F.col("target_size")
    min_target_size = F.col("smallest")
    summary, target_summary, target_before = map(
        F.col, ("summary", "target_summary", "target_before")
    )

    # Join to per-group aggregates first so that pairs within a component are never enumerated.
    group_key = ["shingle", "target_label", "target_lane"]
    has_shared_before = F.bool_and(target_before.isNotNull()) & (
        F.min(target_before) == F.max(target_before)
    )
    target_groups = targets.groupBy(*group_key, "target_lanes").agg(
        F.min(target_size).alias("smallest"),
        F.max(target_size).alias("largest"),
        F.when(has_shared_before, F.min(target_before)).alias("shared_before"),
        F.struct(
            *(F.bit_and(target_summary[field]).alias(field) for field in summary_fields)
        ).alias("set_in_all"),
        F.struct(
            *(F.bit_or(target_summary[field]).alias(field) for field in summary_fields)
        ).alias("set_in_any"),
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("target_lanes") - 1))
    group_masks = F.col("set_in_all"), F.col("set_in_any")
    return (
        prefixes.withColumnsRenamed({"node": "source", "label": "source_label"})
        .join(
            target_groups.withColumn("lane", all_salts).drop("target_lanes"),
            ["shingle", "lane"],
        )
        .where(F.col("source_label") != F.col("target_label"))
        .where(F.coalesce(F.col("before") != F.col("shared_before"), F.lit(True)))
        .where(
            (size >= min_target_size)
            & _meets_jaccard_threshold(remaining, size, min_target_size, threshold)
        )
        .where(
            _passes_summary_filter(
                summary, *group_masks, size + F.least(size, "largest"), threshold
            )
        )
        .join(targets, group_key)
        .where(F.coalesce(F.col("before") != target_before, F.lit(True)))
        .where(
            (target_size < size)
            | (target_size == size) & (F.col("target") < F.col("source"))
        )
        .where(
            _meets_jaccard_threshold(
                F.least(remaining, "target_remaining"), size, target_size, threshold
            )
        )
        .where(
            _passes_summary_filter(
                summary, target_summary, target_summary, size + target_size, threshold
            )
        )
        .select("source", "target", "source_label", "target_label")
        .distinct()
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using two-word shingles and a 0.8 threshold."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return group_near_duplicates(documents, shingle_words=2).select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )
