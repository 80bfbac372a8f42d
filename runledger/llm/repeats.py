"""Seed-and-extend substring deduplication that keeps the first occurrence of each passage.

1. Anchors. Winnowing (Schleimer et al., 2003) selects the minimum-hash shingle in every window.
   Identical windows select the same shingle and adjacent windows usually do, so about one word in
   seven is an anchor.
2. Seeds. Each anchor is joined only to its earliest occurrence, so m occurrences produce m - 1
   seeds. A document's consecutive seeds that align with the same source are merged into a chain.
   Within a document, an anchor is first checked against its previous occurrence, so periodic text
   produces a single repeat.
3. Extension. Each chain is compared with its source word by word, in both directions up to the
   bounds of its windows. Maximal matches at least one window long are repeats.
4. Fallback. A window that does not match at its anchor's first occurrence may still match a later
   one. These few windows, at the boundaries of repeats, are matched in full by a 128-bit digest.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.llm.corpus import (
    CASE_SENSITIVE_TABLE,
    KEY_TYPE,
    TokenizedTexts,
    document_key,
    shuffles_released,
    chunk_by_text_size,
)
from runledger.sources.storage import materialize, new_work_folder

MIN_REPEAT_WORDS = 20
ANCHOR_WORDS = 8

# Heavily referenced sources are salted so that each task slices out roughly this many words.
_LANE_WORDS = 1 << 20

_ANCHOR_SCHEMA = "anchor long, doc_id long, text_hash long, position int, first_window int, last_window int"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def find_repeats(
    documents: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    anchor_words: int = ANCHOR_WORDS,
) -> DataFrame:
    """Return the ``key``, ``start`` and ``stop`` of each maximal span that repeats earlier text.

    A word is part of a span if it lies in a window of ``min_words`` words that also occurs earlier,
    either in a document with a smaller ``doc_id`` or in the same document. Words are split on ASCII
    whitespace, compared exactly and indexed from 0. ``anchor_words`` affects only performance.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError(
            "An anchor needs a word, and cannot be longer than the shortest repeat."
        )
    spark = documents.sparkSession
    work_dir = new_work_folder(spark, "repeats")
    texts_df = documents.select(document_key(documents).alias("key"), "text")
    position, first_window, last_window = map(
        F.col, ("position", "first_window", "last_window")
    )

    def select_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each anchor with the first and last window that select it.

        Runs of windows that repeat within the same document are emitted with a null anchor.
        """
        for chunk in chunk_by_text_size(batches):
            words = TokenizedTexts(chunk["text"], CASE_SENSITIVE_TABLE)
            hashes = words.shingles(anchor_words)

            # Pack the word index into the low 32 bits so the minimum hash also gives its position.
            min_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
            covered = 1
            n_shingles = min_words - anchor_words + 1
            while covered < n_shingles:
                step = min(covered, n_shingles - covered)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered = covered + step

            windows = np.flatnonzero(words.remaining >= min_words)
            selected = (min_hashes[windows] & 0xFFFFFFFF).astype(np.int64)
            is_repeat = _find_local_repeats(words, hashes, windows, selected, min_words)

            yield _build_window_ranges(
                chunk["key"], words, windows[~is_repeat], selected[~is_repeat], hashes
            )

            # Group consecutive local repeats by the first window of their run.
            local_repeats = windows[is_repeat]
            is_run_start = (np.diff(local_repeats, prepend=-2) > 1) | (
                words.position[local_repeats] == 0
            )
            run_starts = np.maximum.accumulate(local_repeats * is_run_start)
            yield _build_window_ranges(chunk["key"], words, local_repeats, run_starts)

    def extend_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each chain's repeats with a null digest and its unmatched windows with a digest.

        Each text row precedes its chain rows, so a document can have any number of chains.
        """
        text, words = None, None
        for chunk in chunk_by_text_size(batches):
            results = []
            texts = chunk["text"].cast(pa.large_binary())
            for row, chain in enumerate(chunk["chain"].to_pylist()):
                if chain is None:
                    text, words = texts[row], None
                    continue
                words = words or text.as_py().split()
                results += [
                    (row, *span) for span in _extend_matches(words, min_words, **chain)
                ]
            if results:
                rows, starts, stops, digests = zip(*results)
                columns = {
                    "key": chunk["key"].take(pa.array(rows)),
                    "start": pa.array(starts, pa.int32()),
                    "stop": pa.array(stops, pa.int32()),
                    "digest": pa.array(digests, pa.binary()),
                }
                yield pa.record_batch(columns)

    with shuffles_released(spark):
        texts_df.mapInArrow(select_anchors, _ANCHOR_SCHEMA).write.parquet(
            f"{work_dir}/anchors"
        )
        winnowed_df = spark.read.parquet(f"{work_dir}/anchors")
        anchors_df = winnowed_df.where(F.col("anchor").isNotNull())

        # Materialize the earliest occurrences so Spark can split skewed anchors across tasks.
        key = F.struct("doc_id", "text_hash")
        earliest = F.min(F.struct(key.alias("key"), position))
        (
            anchors_df.groupBy("anchor")
            .agg(earliest.alias("source"), F.count("*").alias("uses"))
            .where(F.col("uses") > 1)
            .select("anchor", "source")
            .write.parquet(f"{work_dir}/earliest")
        )
        seeds_df = (
            anchors_df.join(spark.read.parquet(f"{work_dir}/earliest"), "anchor")
            .select(
                key.alias("key"),
                F.col("source.key").alias("source_key"),
                (F.col("source.position") - position).alias("shift"),
                first_window,
                last_window,
            )
            .where((F.col("key") != F.col("source_key")) | (F.col("shift") != 0))
        )
        alignment_window = Window.partitionBy("key", "source_key", "shift").orderBy(
            first_window
        )
        is_contiguous = first_window <= F.lag(last_window).over(alignment_window) + 1
        (
            seeds_df.withColumn(
                "opens", F.when(is_contiguous, None).otherwise(first_window)
            )
            .withColumn("start", F.max("opens").over(alignment_window))
            .groupBy("key", "source_key", "shift", "start")
            .agg((F.max(last_window) + min_words).alias("stop"))
            .write.parquet(f"{work_dir}/chains")
        )
        chains_df = spark.read.parquet(f"{work_dir}/chains")

        # Shuffle only the source words aligned with each chain, however long the source text is.
        n_salts = F.ceil(F.sum(F.col("stop") - F.col("start")) / _LANE_WORDS).cast(
            "int"
        )
        salt_counts_df = chains_df.groupBy(F.col("source_key").alias("key")).agg(
            n_salts.alias("lanes")
        )
        sources_df = materialize(
            texts_df.join(salt_counts_df, "key").dropDuplicates(["key"]), "sources"
        )
        sources_df = sources_df.withColumnRenamed("key", "source_key")
        hot_keys_df = materialize(
            sources_df.where(F.col("lanes") > 1).drop("text"), "popular-sources"
        )
        chains_df = chains_df.join(hot_keys_df, "source_key", "left").withColumn(
            "lane", F.pmod(F.hash("key", "start"), F.coalesce("lanes", F.lit(1)))
        )
        sources_df = sources_df.select(
            "source_key",
            F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane"),
            F.regexp_extract_all("text", F.lit(r"\S+"), 0).alias("words"),
        )
        aligned_start = F.greatest("start", -F.col("shift"))
        length = F.col("stop") - aligned_start
        source_words = F.slice("words", aligned_start + F.col("shift") + 1, length)
        chain = F.struct(
            "start",
            "stop",
            aligned_start.alias("opposite_from"),
            F.array_join(source_words, " ").cast("binary").alias("opposite"),
        )
        (
            chains_df.join(sources_df, ["source_key", "lane"])
            .select("key", chain.alias("chain"))
            .unionByName(texts_df.dropna(subset=["text"]), allowMissingColumns=True)
            .repartition("key")
            .sortWithinPartitions(
                "key.text_hash", "key.doc_id", F.col("chain").isNotNull()
            )
            .mapInArrow(
                extend_chains, f"key {KEY_TYPE}, start int, stop int, digest binary"
            )
            .write.parquet(f"{work_dir}/extended")
        )
        extended_df = spark.read.parquet(f"{work_dir}/extended")

        unmatched_df = extended_df.where(F.col("digest").isNotNull())
        location = F.struct("key", "start")
        first_occurrences_df = (
            unmatched_df.groupBy("digest")
            .agg(F.min(location).alias("first_place"), F.count("*").alias("uses"))
            .where(F.col("uses") > 1)
            .checkpoint()
        )
        repeats_df = (
            unmatched_df.join(first_occurrences_df, "digest")
            .where(location != F.col("first_place"))
            .select("key", "start", "stop")
            .union(extended_df.where(F.col("digest").isNull()).drop("digest"))
            .union(
                winnowed_df.where(F.col("anchor").isNull()).select(
                    key, first_window, last_window + min_words
                )
            )
        )

        # Merge overlapping or adjacent repeats into one span, regardless of their sources.
        span_window = Window.partitionBy("key").orderBy("start")
        prev_max_stop = F.max("stop").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        start = F.col("start")
        return (
            repeats_df.withColumn(
                "opens", F.when(start <= prev_max_stop, None).otherwise(start)
            )
            .withColumn("start", F.max("opens").over(span_window))
            .groupBy("key", "start")
            .agg(F.max("stop").alias("stop"))
            .checkpoint()
        )


def _build_window_ranges(
    keys: pa.Array,
    words: TokenizedTexts,
    windows: np.ndarray,
    places: np.ndarray,
    hashes: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Build one row per run of windows that share a word index in ``places``.

    The anchor is the hash at that index, or null if ``hashes`` is not given.
    """
    first_indices = np.flatnonzero(np.diff(places, prepend=-1))
    last_indices = np.flatnonzero(np.diff(places, append=-1))
    places = places[first_indices]
    doc_ids, text_hashes = keys.take(words.owner[places]).flatten()
    anchors = (
        pa.nulls(len(places), "int64")
        if hashes is None
        else hashes[places].view(np.int64)
    )
    columns = {
        "anchor": anchors,
        "doc_id": doc_ids,
        "text_hash": text_hashes,
        "position": words.position[places].astype(np.int32),
        "first_window": words.position[windows[first_indices]].astype(np.int32),
        "last_window": words.position[windows[last_indices]].astype(np.int32),
    }
    return pa.record_batch(columns)


def _find_local_repeats(
    words: TokenizedTexts,
    hashes: np.ndarray,
    windows: np.ndarray,
    selected: np.ndarray,
    min_words: int,
) -> np.ndarray:
    """Return a mask of windows that match at their anchor's previous selection in the same text."""
    positions = selected[np.flatnonzero(np.diff(selected, prepend=-1))]
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    distance_to_prev = np.zeros(len(hashes), np.int64)
    distance_to_prev[positions[1:]] = np.diff(positions) * (
        hashes[positions[1:]] == hashes[positions[:-1]]
    )

    shifts = distance_to_prev[selected]
    candidates = np.flatnonzero((shifts > 0) & (shifts <= words.position[windows]))
    for offset in range(min_words):
        indices = windows[candidates] + offset
        candidates = candidates[
            words.hashes[indices] == words.hashes[indices - shifts[candidates]]
        ]
    is_repeat = np.zeros(len(windows), bool)
    is_repeat[candidates] = True
    return is_repeat


def _extend_matches(
    words: list[bytes],
    min_words: int,
    start: int,
    stop: int,
    opposite_from: int,
    opposite: bytes,
) -> Iterator[tuple[int, int, bytes | None]]:
    """Compare ``words[start:stop]`` with the source text ``opposite``, aligned at ``opposite_from``.

    Yields each maximal match of at least ``min_words`` words with no digest, and each unmatched
    window with its digest.
    """
    if opposite_from == start and opposite == b" ".join(words[start:stop]):
        yield start, stop, None
        return
    source_words = opposite.split()
    mismatches = [
        i for i, word in enumerate(source_words, opposite_from) if word != words[i]
    ]
    match_bounds = pairwise(
        [opposite_from - 1, *mismatches, opposite_from + len(source_words)]
    )
    unmatched, next_window = [], start
    for mismatch, match_stop in match_bounds:
        if match_stop - mismatch > min_words:
            yield mismatch + 1, match_stop, None
            unmatched += range(next_window, mismatch + 1)
            next_window = match_stop - min_words + 1
    for i in [*unmatched, *range(next_window, stop - min_words + 1)]:
        yield i, i + min_words, xxhash.xxh3_128_digest(
            b" ".join(words[i : i + min_words])
        )


def remove_repeats(
    documents: DataFrame,
    min_words: int = MIN_REPEAT_WORDS,
    anchor_words: int = ANCHOR_WORDS,
) -> DataFrame:
    """Remove the spans found by ``find_repeats``, preserving the remaining text's formatting.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    and the remaining ``text``. A null text has zero words and stays null. Rows with the same id and
    text are treated as one document. Different texts sharing an id are ordered by hash, and null
    ids sort first. A very long text needs about 40 times its size in task memory, however
    repetitive it is. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    spans_df = (
        find_repeats(documents, min_words, anchor_words)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )

    def strip_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            texts = chunk["text"].cast(pa.large_binary()).to_pylist()
            word_counts = [len(text.split()) if text else 0 for text in texts]
            for row, spans in enumerate(chunk["spans"].to_pylist()):
                if spans:
                    texts[row] = _remove_spans(texts[row], spans)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_words": word_counts,
                "spans": chunk["spans"],
                "text": pa.array(texts, pa.string()),
            }
            yield pa.record_batch(columns)

    n_removed = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.stop - span.start
    )
    return (
        documents.select(document_key(documents).alias("key"), "text")
        .join(spans_df, "key", "left")
        .select("key.doc_id", "text", F.coalesce("spans", F.array()).alias("spans"))
        .mapInArrow(
            strip_repeats,
            f"doc_id long, n_words long, spans {_SPANS_TYPE}, text string",
        )
        .select(
            "doc_id",
            "n_words",
            n_removed.cast("long").alias("n_removed"),
            "spans",
            "text",
        )
    )


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    """Remove the words in ``spans``, and their trailing whitespace, from ``text``."""
    is_space = np.frombuffer(
        b" " + text.translate(CASE_SENSITIVE_TABLE), np.uint8
    ) == ord(" ")
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    offsets = [
        0,
        *(word_starts[span[field]] for span in spans for field in ("start", "stop")),
        len(text),
    ]
    return b"".join(
        text[start:stop] for start, stop in zip(offsets[0::2], offsets[1::2])
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and repeated word counts and a digest of its remaining words."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return remove_repeats(documents).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
