"""Shared utilities for corpus operators: document join keys, tokenization and shingle hashing.

A corpus has hundreds of words per row, so creating a Spark row or Python object per word is too
expensive. Instead, tasks tokenize and hash a few megabytes of text at a time with NumPy.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: long, text_hash: long>"

# Byte translation tables for text normalization. Each maps all word delimiters to a space.
CASE_SENSITIVE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_WORD_BYTES = 32

# Cap the bitmap filter that tasks probe at 16 MiB, regardless of how many hashes it is built from.
_MAX_BITMAP_FILTER_BITS = 1 << 27


def document_key(documents: DataFrame) -> Column:
    """Build a document's join key from its ``doc_id`` and a hash of its ``text``.

    Rows with the same id but different text get different keys, and joins on the key are null-safe.
    """
    return F.struct(
        documents["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(documents["text"]).alias("text_hash"),
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files when it finishes, without waiting for garbage collection.

    Use this for steps that each end in a table write or checkpoint, so their shuffle output is never
    needed again. Peak disk usage is then that of the largest step instead of the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def chunk_by_text_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes`` of ``text``, never splitting a row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, stop in pairwise([*chunk_starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def build_bitmap_filter(hashes_df: DataFrame) -> np.ndarray:
    """Build a bitmap filter from the hashes in the first column. A join removes false positives."""
    n_bits = min(1 << (hashes_df.count().bit_length() + 10), _MAX_BITMAP_FILTER_BITS)
    bit_index = hashes_df[0].bitwiseAND(n_bits - 1).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    blocks = (
        hashes_df.groupBy(F.shiftright(bit_index, 6)).agg(F.bit_or(bit_mask)).toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[blocks.column(0).to_numpy()] = blocks.column(1).to_numpy()
    return bitmap


def probe_bitmap_filter(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the signed 64-bit hashes whose bit is set in the bitmap."""
    return bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63) & 1 != 0


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed across the batch. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, at index ``position[i]`` within text ``owner[i]``.
    ``remaining[i]`` is the number of words left in that text, including word ``i``. Text ``t`` has
    ``counts[t]`` words.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        self.data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != ord(" ")
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]

        text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        first_word_indices = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(first_word_indices)
        self.owner = np.repeat(np.arange(len(encoded)), self.counts)
        self.position = np.arange(len(self.starts)) - first_word_indices[self.owner]
        self.remaining = self.counts[self.owner] - self.position
        self.hashes = self._hash_words()

    def _hash_words(self) -> np.ndarray:
        """Hash words in vectorized eight-byte steps. The few long words are hashed individually."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            indices = np.flatnonzero(lengths > offset) if offset else slice(None)
            excess_bits = 8 * np.maximum(offset + 8 - lengths[indices], 0).astype(
                np.uint64
            )
            word_bytes = uint64_view[self.starts[indices] + offset] << excess_bits
            hashes[indices] = mix_hashes(hashes[indices] ^ word_bytes)
        for i in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def shingles(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of the ``size`` words starting at each word, truncated at text end."""
        hashes = self.hashes.copy()
        for offset in range(1, size):
            weight = np.uint64(pow(int(_HASH_MULTIPLIER), offset, 2**64))
            hashes[:-offset] += (
                self.hashes[offset:] * weight * (self.remaining[:-offset] > offset)
            )
        return mix_hashes(hashes)


def compute_shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct ``size``-word shingles as ascending signed 64-bit hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``size`` words
    produces one shingle, and a text with no words produces none.
    """
    tokens = TokenizedTexts(texts, LOWERCASE_TABLE)
    is_shingle_start = (tokens.remaining >= size) | (tokens.position == 0)
    hashes = tokens.shingles(size)[is_shingle_start].view(np.int64)
    offsets = np.searchsorted(tokens.owner[is_shingle_start], np.arange(len(texts) + 1))
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return [
        hashes[start:stop][is_first[start:stop]]
        for start, stop in pairwise(offsets.tolist())
    ]
