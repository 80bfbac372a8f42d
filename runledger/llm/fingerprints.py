"""Document fingerprints: bottom-k sketches of shingle hashes (Broder, 1997; Beyer et al., 2007).

A sketch is the ascending array of a text's k smallest distinct shingle hashes. This is a uniform
sample of its shingles that is consistent across texts, so sketches can be merged and compared.
A sketch shorter than k contains every shingle, and estimates from such sketches are exact. A null
sketch, for example from an outer join, is unknown: ``union_sketches`` and all estimators return null.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.corpus import compute_shingle_sets, chunk_by_text_size

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_MAX_HASH = 2**63 - 1


def compute_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a full text, normalizing ASCII case and whitespace.

    A text shorter than a shingle counts as one shingle. A null or blank text has an empty sketch.
    """

    @F.arrow_udf("array<long>")
    def compute_bottom_k_hashes(texts: pa.Array) -> pa.Array:
        sketches = [
            shingles[:k].copy()
            for chunk in chunk_by_text_size([pa.record_batch({"text": texts})])
            for shingles in compute_shingle_sets(chunk["text"], shingle_words)
        ]
        return pa.array(sketches, pa.list_(pa.int64()))

    return compute_bottom_k_hashes(text)


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and estimated ``distinct_shingles`` per row, without a shuffle.

    Each row is sketched independently, even for null or duplicate ids. Very long texts are processed
    in full and use about 25 times their size in memory. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    sketches_df = documents.select(
        "doc_id", compute_sketch(F.col("text"), k, shingle_words).alias("sketch")
    )
    return sketches_df.withColumn(
        "distinct_shingles", distinct_shingles(F.col("sketch"), k)
    )


def union_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    sketches_df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Aggregate to one ``sketch`` per group, such as a book's pages or a source's documents.

    If the chunks of a text overlap by one word less than the shingle size, the result equals the
    sketch of the full text. Null keys form their own group, and a null sketch is treated as empty.
    Each task emits at most k hashes per group, regardless of group size.
    """
    hashes_df = sketches_df.select(
        F.struct(*keys).alias("group"), F.explode_outer("sketch").alias("hash")
    )
    group_window = Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    return (
        hashes_df.distinct()
        .withColumn("rank", F.row_number().over(group_window))
        .where(F.col("rank") <= k)
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("hash")).alias("sketch"))
        .select("group.*", "sketch")
    )


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the cardinality of the sketched set from its k-th smallest hash."""
    normalized_kth_hash = F.get(sketch, k - 1).cast("double") / 2.0**64 + 0.5
    return F.coalesce(
        F.try_divide(F.lit(k - 1), normalized_kth_hash), F.array_size(sketch)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate Jaccard similarity as the fraction of the union sketch present in both sets.

    Two empty sets are considered identical and return 1.
    """
    union = union_sketches(left, right, k)
    intersection = F.array_intersect(union, F.array_intersect(left, right))
    return F.when(left == right, 1.0).otherwise(
        F.array_size(intersection) / F.size(union)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also appear in ``reference``.

    If ``reference`` holds k hashes, membership can only be tested up to its largest hash. The result
    is null if ``query`` has no hashes in that range. An empty ``query`` returns 1.
    """
    hash_threshold = F.coalesce(F.get(reference, k - 1), F.lit(_MAX_HASH))
    n_comparable = F.size(F.filter(query, lambda value: value <= hash_threshold))
    n_matched = F.array_size(F.array_intersect(query, reference))
    return F.when(n_matched == F.size(query), 1.0).otherwise(
        F.try_divide(n_matched, n_comparable)
    )
