"""Benchmark decontamination: find documents that contain passages from benchmark items.

This is a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008) between
item windows and all document spans of the same length. A window is a set of shingles with their
offsets. Any span that meets the containment threshold must contain one of the window's rarest
shingles (its prefix), so only those are joined. Candidate spans are then verified word by word.

The corpus is scanned twice and never shuffled. Only occurrences of prefix shingles are shuffled.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.corpus import (
    KEY_TYPE,
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    build_bitmap_filter,
    document_key,
    probe_bitmap_filter,
    chunk_by_text_size,
)
from runledger.sources.storage import materialize, new_work_folder

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

# Salt buckets for the shingle join, to reduce skew from passages repeated across the corpus.
SALT_BUCKETS = 16

# Documents that match the same item list are spread over at most this many salt buckets.
LIST_SALT_BUCKETS = 1_024


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Measure each document's overlap with the ``text`` of the benchmark items (``item_id``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or the entire item if it is shorter. It matches
    a document span of the same length that has at least ``min_containment`` of its three-word
    shingles at the same offsets: 1 requires an exact match, and lower values tolerate substitutions.

    Returns ``doc_id``, the join ``key``, ``n_words``, ``n_hit`` (words covered by any match), the
    sorted matching ``item_ids`` and ``contaminated``. There is one output row per document row, even
    for null or duplicate ids. Null and empty texts in either input have no words. Duplicate items
    count once, and an item with a null id flags contamination but is omitted from ``item_ids``.
    Other columns are ignored. An empty corpus returns no rows, and an empty benchmark flags no
    documents. Very long texts are searched in full, in linear time and about 25 times their size in
    memory.
    """
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "A window needs a word, and containment must lie above 0 and up to 1."
        )
    spark = documents.sparkSession
    work_dir = new_work_folder(spark, "contamination")
    texts_df = documents.select(document_key(documents).alias("key"), "text")

    # Extract sliding windows from the benchmark items, each with its shingles in order.
    def extract_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            tokens = TokenizedTexts(chunk["text"], ALPHANUMERIC_TABLE)
            hashes = tokens.shingles(min(SHINGLE_WORDS, window_words)).view(np.int64)
            starts = np.flatnonzero(
                (tokens.remaining >= window_words) | (tokens.position == 0)
            )
            lengths = np.minimum(tokens.remaining[starts], window_words)
            stops = starts + np.maximum(lengths - SHINGLE_WORDS + 1, 1)
            shingles = [hashes[start:stop] for start, stop in zip(starts, stops)]
            columns = {
                "item_id": chunk["item_id"].take(tokens.owner[starts]),
                "window": _join_word_ranges(tokens, starts, starts + lengths),
                "length": lengths,
                "shingles": pa.array(shingles, pa.list_(pa.int64())),
            }
            yield pa.record_batch(columns)

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    benchmark.select("item_id", "text").mapInArrow(
        extract_windows,
        f"item_id {id_type}, window string, length long, shingles array<long>",
    ).write.parquet(f"{work_dir}/windows")
    item_windows_df = spark.read.parquet(f"{work_dir}/windows")
    shingle_size = F.least("length", F.lit(SHINGLE_WORDS))
    shingle_sizes = [
        size for (size,) in item_windows_df.select(shingle_size).distinct().collect()
    ]

    # Deduplicate windows. Those from one passage share an item list, keyed by its hash (``owners``).
    windows_df = materialize(
        item_windows_df.groupBy("window", "length", "shingles")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("owners", F.unhex(F.sha2(F.to_json("item_ids"), 256))),
        "distinct-windows",
    )

    # Count the corpus frequency of each benchmark shingle to find the rarest ones.
    benchmark_bitmap = spark.sparkContext.broadcast(
        build_bitmap_filter(
            item_windows_df.select(F.explode("shingles").alias("shingle"))
        )
    )

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            tokens = TokenizedTexts(chunk["text"], ALPHANUMERIC_TABLE)
            for size in shingle_sizes:
                _, hashes = _prefilter_shingles(tokens, size, benchmark_bitmap.value)
                yield pa.record_batch(
                    [*np.unique(hashes, return_counts=True)], ["shingle", "uses"]
                )

    shingle_counts_df = (
        texts_df.select("text")
        .mapInArrow(count_shingles, "shingle long, uses long")
        .groupBy("shingle")
        .agg(F.sum("uses").alias("uses"))
    )
    min_overlap = F.greatest(
        F.ceil(F.round(F.size("shingles") * min_containment, 9)), F.lit(1)
    )
    frequency_window = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("uses"), "offset"
    )
    (
        windows_df.drop("item_ids")
        .select(
            "*",
            min_overlap.alias("needed"),
            F.posexplode("shingles").alias("offset", "shingle"),
        )
        .join(shingle_counts_df, "shingle", "left")
        .withColumn("rank", F.row_number().over(frequency_window))
        .where(F.col("rank") <= F.size("shingles") - F.col("needed") + 1)
        .where(F.col("uses").isNotNull())
        .select("shingle", "offset", "window", "length", "needed", "owners")
        .write.parquet(f"{work_dir}/prefixes")
    )
    prefixes_df = spark.read.parquet(f"{work_dir}/prefixes")

    # Emit a probe per prefix shingle occurrence, with enough context to cover any aligned window.
    prefix_bitmap = spark.sparkContext.broadcast(build_bitmap_filter(prefixes_df))

    def find_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            tokens = TokenizedTexts(chunk["text"], ALPHANUMERIC_TABLE)
            hits = [
                _prefilter_shingles(tokens, size, prefix_bitmap.value)
                for size in shingle_sizes or [1]
            ]
            indices, hashes = map(np.concatenate, zip(*hits))
            sort_order = np.argsort(indices)
            indices = indices[sort_order]
            hashes = hashes[sort_order]
            lookback = np.minimum(
                tokens.position[indices], max(window_words - SHINGLE_WORDS, 0)
            )
            stops = indices + np.minimum(tokens.remaining[indices], window_words)
            probes = pa.StructArray.from_arrays(
                [
                    hashes,
                    tokens.position[indices],
                    lookback,
                    _join_word_ranges(tokens, indices - lookback, stops),
                ],
                ["shingle", "position", "lead", "context"],
            )
            offsets = np.searchsorted(
                tokens.owner[indices], np.arange(chunk.num_rows + 1)
            )
            columns = [
                chunk["key"],
                tokens.counts,
                pa.ListArray.from_arrays(offsets, probes),
            ]
            yield pa.record_batch(columns, ["key", "n_words", "probes"])

    probe_type = "struct<shingle: long, position: long, lead: long, context: string>"
    texts_df.mapInArrow(
        find_probes, f"key {KEY_TYPE}, n_words long, probes array<{probe_type}>"
    ).write.parquet(f"{work_dir}/probes")
    probes_df = spark.read.parquet(f"{work_dir}/probes")

    # Generate candidates, keeping only those where the aligned window fits inside the document.
    span_start = F.col("position") - F.col("offset")
    span_length = F.col("length")
    candidates_df = (
        probes_df.select("key", "n_words", F.inline("probes"))
        .withColumn("salt", F.pmod(F.hash("key"), F.lit(SALT_BUCKETS)))
        .join(
            prefixes_df.withColumn("salt", F.explode(F.lit([*range(SALT_BUCKETS)]))),
            ["shingle", "salt"],
        )
        .where(span_length <= F.col("n_words"))
        .where(span_start.between(0, F.col("n_words") - span_length))
    )

    # Verify candidates: flag matching words, then count the shingles whose words all match.
    span_tokens = F.slice(
        F.split("context", " "), F.col("lead") - F.col("offset") + 1, span_length
    )
    window_tokens = F.split("window", " ")
    match_flags = F.zip_with(
        span_tokens, window_tokens, lambda x, y: F.when(x == y, "y").otherwise("n")
    )
    match_pattern = F.format_string("(?=y{%d})", shingle_size)
    (
        candidates_df.where(
            F.regexp_count(F.array_join(match_flags, ""), match_pattern)
            >= F.col("needed")
        )
        .select(
            "key",
            "owners",
            span_start.alias("start"),
            (span_start + span_length).alias("stop"),
        )
        .distinct()
        .write.parquet(f"{work_dir}/occurrences")
    )
    occurrences_df = spark.read.parquet(f"{work_dir}/occurrences")

    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = F.greatest("start", F.max("stop").over(preceding_rows))
    hit_counts_df = (
        occurrences_df.withColumn(
            "added", F.greatest(F.col("stop") - uncovered_start, F.lit(0))
        )
        .groupBy("key")
        .agg(F.sum("added").alias("n_hit"))
    )
    hit_items_df = _collect_items_by_document(occurrences_df, windows_df)
    return probes_df.join(
        hit_counts_df.join(hit_items_df, "key"), "key", "left"
    ).select(
        "key.doc_id",
        "key",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def _collect_items_by_document(
    occurrences_df: DataFrame, windows_df: DataFrame
) -> DataFrame:
    """Collect the sorted ``item_ids`` of the matching windows for each document.

    A shared instruction can appear in thousands of items and in much of the corpus. Each document
    therefore joins to an item list once, however many of its windows match, and each list is
    replicated only to the salt buckets that reference it.
    """
    salt = F.pmod(F.hash("key"), F.lit(LIST_SALT_BUCKETS))
    hits_df = occurrences_df.select("key", "owners").distinct().withColumn("salt", salt)
    item_lists_df = windows_df.select("owners", "item_ids").distinct()
    salted_lists_df = (
        occurrences_df.select("owners", salt.alias("salt"))
        .distinct()
        .join(item_lists_df, "owners")
    )
    return (
        hits_df.join(salted_lists_df, ["owners", "salt"])
        .select("key", F.explode_outer("item_ids").alias("item_id"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _join_word_ranges(
    tokens: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Join the words in each ``[start, stop)`` range into a string separated by single spaces."""
    byte_ranges = zip(tokens.starts[starts].tolist(), tokens.ends[stops - 1].tolist())
    return pa.array(
        [b" ".join(tokens.data[a:b].split()) for a, b in byte_ranges], pa.string()
    )


def _prefilter_shingles(
    tokens: TokenizedTexts, size: int, bitmap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and hashes of ``size``-word shingles that pass the bitmap filter."""
    hashes = tokens.shingles(size).view(np.int64)
    indices = np.flatnonzero(
        probe_bitmap_filter(hashes, bitmap) & (tokens.remaining >= size)
    )
    return indices, hashes[indices]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a digest of the matching item ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
