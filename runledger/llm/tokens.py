"""Token counting, encoding and decoding with a given vocabulary.

Words repeat heavily in text, so each job runs its expensive step once per distinct word.
Vocabulary files are read on the driver and broadcast to the executors.
"""

import codecs
import json
import os
import string
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runledger.llm.corpus import (
    KEY_TYPE,
    document_key,
    shuffles_released,
    chunk_by_text_size,
)
from runledger.sources.storage import new_work_folder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text that a task splits at once. Larger chunks deduplicate words more effectively.
CHUNK_BYTES = 1 << 23

# Number of documents whose tokens a task materialises at once.
_SLICE_ROWS = 256

# Limits on the broadcast table of frequent words: number of words, and bytes per word.
MAX_FREQUENT_WORDS = 1 << 19
MAX_FREQUENT_WORD_BYTES = 48

# Pre-tokenisation patterns that define a word for byte-level BPE and WordPiece vocabularies.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_PIECE_WORD_PATTERN = r"[^\s\p{P}!-/:-@\[-`{-~]+|\S"

# Byte-level vocabularies map printable bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_SYMBOLS = "".join(
    chr(b if b in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(b))
    for b in range(256)
)
_BYTE_BY_SYMBOL = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

# Text is split between two bytes whose flags share a bit: bit 0 for whitespace after
# non-whitespace, bit 1 for punctuation after a letter. No token spans such a split in any context.
_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = b"!\"#$%&'()*+,-./:;?"
_BEFORE_SPLIT_FLAGS = bytes((b > 0x20) + 2 * (b in _LETTERS) for b in range(256))
_AFTER_SPLIT_FLAGS = bytes(
    (b in b" \t\n\r") + 2 * (b in _PUNCTUATION) for b in range(256)
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words that tokenise the same in isolation as in context.

    Words keep their leading whitespace, so concatenating them restores the text. A null text has no
    words. Splits depend on ASCII only: finer ones are left to the tokenizer, which may use a newer
    Unicode definition of a letter.
    """
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = b"".join(encoded)
    before_flags = np.frombuffer(data.translate(_BEFORE_SPLIT_FLAGS), np.uint8)
    after_flags = np.frombuffer(data.translate(_AFTER_SPLIT_FLAGS), np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = before_flags[:-1] & after_flags[1:]

    octets = np.frombuffer(data, np.uint8)
    after_multibyte = np.flatnonzero(is_split[1:] & (octets > 0x7F)) + 1
    suffixes = (
        octets[after_multibyte - 2].astype(np.uint16) << 8 | octets[after_multibyte - 1]
    )
    is_split[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False

    text_starts = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
    is_split[text_starts] = True
    offsets = np.flatnonzero(is_split).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(offsets, text_starts), words)


# Token counts


@dataclass(frozen=True)
class Vocabulary:
    """Word-initial pieces, continuation pieces, and the regex that matches a word."""

    first_pieces: frozenset[bytes]
    later_pieces: frozenset[bytes]
    word_pattern: str


def read_vocabulary(path: str) -> Vocabulary:
    """Read a WordPiece ``.txt`` (``##`` marks continuation pieces) or a byte-level ``.json``."""
    if path.endswith(".txt"):
        pieces = Path(path).read_bytes().split()
        continuations = {
            piece for piece in pieces if piece.startswith(b"##") and len(piece) > 2
        }
        initial = frozenset(pieces) - continuations
        return Vocabulary(
            initial,
            frozenset(piece[2:] for piece in continuations),
            WORD_PIECE_WORD_PATTERN,
        )
    symbols = json.loads(read_byte_level_tokenizer(path))["model"]["vocab"]
    pieces = frozenset(bytes(map(_BYTE_BY_SYMBOL.get, piece)) for piece in symbols)
    return Vocabulary(pieces, pieces, BYTE_LEVEL_WORD_PATTERN)


_WORD_START, _INSIDE_WORD, _DEAD = 0, 1, -1


def build_automaton(
    vocabulary: Vocabulary,
) -> tuple[dict[int, int], list[int], list[int]]:
    """Build the vocabulary trie: edges keyed by ``node << 8 | byte``, failure links and pop counts.

    Implements LinMaxMatch (Song et al., 2021), storing only the number of pieces each failure pops.
    When no edge matches, greedy matching would emit ``pops[node]`` pieces from the bytes read so
    far, and the remaining suffix leads to ``failure[node]``. No byte is therefore read twice.
    """
    children, is_piece = [{}, {}], [False, False]
    roots = {
        _WORD_START: vocabulary.first_pieces,
        _INSIDE_WORD: vocabulary.later_pieces,
    }
    for root, pieces in roots.items():
        for piece in sorted(pieces):
            node = root
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
                    is_piece.append(False)
            is_piece[node] = True

    edges = {}
    failure = [_DEAD] * len(children)
    pops = [0] * len(children)
    queue = deque(roots)
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            edges[parent << 8 | byte] = node
            queue.append(node)
            if is_piece[node]:
                failure[node], pops[node] = _INSIDE_WORD, 1
                continue
            fallback = failure[parent]
            pop_count = pops[parent]
            while fallback != _DEAD and byte not in children[fallback]:
                fallback, pop_count = failure[fallback], pop_count + pops[fallback]
            if fallback != _DEAD:
                failure[node], pops[node] = children[fallback][byte], pop_count
    return edges, failure, pops


def count_pieces(
    word: bytes, edges: dict[int, int], failure: list[int], pops: list[int]
) -> int:
    """Count the pieces in a word under greedy longest-match, or return 0 if matching fails."""
    node, n_pieces = _WORD_START, 0
    for byte in word:
        while (next_node := edges.get(node << 8 | byte)) is None:
            node, n_pieces = failure[node], n_pieces + pops[node]
            if node == _DEAD:
                return 0
        node = next_node
    while node != _INSIDE_WORD:
        node, n_pieces = failure[node], n_pieces + pops[node]
        if node == _DEAD:
            return 0
    return n_pieces


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` under greedy longest-match.

    A word that cannot be tokenised counts as one unknown token. Texts are not normalised, and run
    time is linear in text length regardless of word length. A null or empty text has counts of 0.
    Rows are counted independently, even with null or duplicate ids. Other columns are ignored, and
    empty input gives empty output. No shuffle is needed.
    """
    automaton = documents.sparkSession.sparkContext.broadcast(
        build_automaton(vocabulary)
    )
    word_pattern = vocabulary.word_pattern

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = automaton.value
        find_words = regex.compile(word_pattern).findall

        @lru_cache(maxsize=1 << 18)
        def get_counts(segment: str) -> tuple[int, int, int]:
            piece_counts = [
                count_pieces(word.encode(), *tables) for word in find_words(segment)
            ]
            return (
                len(piece_counts),
                sum(piece_counts) + piece_counts.count(0),
                piece_counts.count(0),
            )

        for chunk in chunk_by_text_size(batches, CHUNK_BYTES):
            words = split_words(chunk["text"])
            dict_encoded = words.values.dictionary_encode()
            counts = [
                (
                    get_counts(word)
                    if len(word) <= MAX_FREQUENT_WORD_BYTES
                    else get_counts.__wrapped__(word)
                )
                for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
            ]
            columns = {"doc_id": chunk["doc_id"]}
            counts_per_word = np.array(counts, np.int64).reshape(-1, 3).T
            for name, values in zip(
                ("n_words", "n_tokens", "n_unknown"), counts_per_word
            ):
                prefix_sums = np.append(
                    0, np.cumsum(values[dict_encoded.indices.to_numpy()])
                )
                columns[name] = np.diff(prefix_sums[words.offsets.to_numpy()])
            yield pa.record_batch(columns)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count_batches, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens by greedy longest-match with the default vocabulary."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(documents, read_vocabulary(default_tokenizer_path()))


# BPE encoding and decoding


def read_byte_level_tokenizer(path: str) -> str:
    """Return a tokenizer's JSON text, raising ``ValueError`` if it cannot be applied per word."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer.")
    for token in config["added_tokens"]:
        content = token["content"]
        is_one_word = (
            len(split_words(pa.array([content])).values) == 1 and " " not in content
        )
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        if not is_one_word or needs_context or content.isalpha():
            raise ValueError(
                f"The added token {content!r} cannot be found word by word."
            )
    return tokenizer_json


class WordEncoder:
    """Encodes the words from ``split_words`` with the tokenizers library."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. Alphabetic words need only merges, not pre-tokenisation."""
        apply_merges = self.tokenizer.model.tokenize
        encode = self.tokenizer.encode
        ids, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            if word.removeprefix(" ").isalpha():
                symbols, _ = codecs.charmap_decode(
                    word.encode(), "strict", BYTE_SYMBOLS
                )
                ids += [token.id for token in apply_merges(symbols)]
            else:
                ids += encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))


def build_piece_table(tokenizer_json: str) -> pa.Table:
    """Build a lookup table from each byte-level token ``id`` to the bytes of its ``piece``."""
    config = json.loads(tokenizer_json)
    piece_by_id = {
        token_id: bytes(map(_BYTE_BY_SYMBOL.get, symbols))
        for symbols, token_id in config["model"]["vocab"].items()
    }
    piece_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.table(
        {"id": pa.array(piece_by_id, pa.int32()), "piece": list(piece_by_id.values())}
    )


def decode_token_ids(ids: pa.ListArray, piece_table: pa.Table) -> pa.Array:
    """Hash-join lists of token ids to the piece table and concatenate each list into a text.

    The vocabulary has a fixed size, so this is a broadcast join. It runs on Arrow columns within
    the task, because one Spark row per token costs several times as much as all the other work.
    """
    indices = pc.index_in(ids.flatten(), value_set=piece_table["id"])
    pieces = piece_table["piece"].take(indices).combine_chunks().fill_null(b"")
    offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    texts = pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), b"").to_pylist()
    return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
    round_trip: bool = False,
) -> DataFrame:
    """Encode documents into ``doc_id``, token ``ids`` and their little-endian ``packed_ids``.

    Each distinct word in the corpus is encoded once into a table, and the ids are joined back by
    position. Up to ``max_frequent_words`` of the most frequent words, which would be hot keys in
    that join, are broadcast and looked up map-side. Only the remaining words are shuffled; the
    result is the same either way. With ``round_trip``, the same task also decodes the ids into a
    ``decoded`` column for verification.

    A null or empty text has no ids. Each input row gives one output row, even with a null or
    duplicate ``doc_id``. Other columns are ignored, and empty input gives empty output.
    """
    spark = documents.sparkSession
    work_dir = new_work_folder(spark, "bpe")
    tokenizer_json = spark.sparkContext.broadcast(
        read_byte_level_tokenizer(tokenizer_path)
    )
    texts = documents.select(document_key(documents).alias("key"), "text")

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches, CHUNK_BYTES):
            counts = split_words(chunk["text"]).values.value_counts()
            yield pa.record_batch(counts.flatten(), names=["word", "uses"])

    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json.value)
        for batch in batches:
            yield batch.append_column("ids", encoder.encode(batch["word"]))

    with shuffles_released(spark):
        (
            texts.select("text")
            .mapInArrow(count_words, "word string, uses long")
            .groupBy("word")
            .agg(F.sum("uses").alias("uses"))
            .mapInArrow(encode_words, "word string, uses long, ids array<int>")
            .write.parquet(f"{work_dir}/words", compression="zstd")
        )
    word_table = spark.read.parquet(f"{work_dir}/words")
    frequent_words = spark.sparkContext.broadcast(
        _select_frequent_words(word_table, max_frequent_words)
    )

    def look_up_ranks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map each word to its rank in the frequent-word table, or to -1 if it is rare."""
        for chunk in chunk_by_text_size(batches, CHUNK_BYTES):
            words = split_words(chunk["text"])
            ranks = pc.index_in(
                words.values, value_set=frequent_words.value["word"]
            ).fill_null(-1)
            rare_indices = np.flatnonzero(ranks.to_numpy() < 0)
            rare_offsets = np.searchsorted(rare_indices, words.offsets.to_numpy())
            columns = {
                "key": chunk["key"],
                "ranks": pa.ListArray.from_arrays(words.offsets, ranks),
                "rare_words": pa.ListArray.from_arrays(
                    rare_offsets, words.values.take(rare_indices)
                ),
            }
            yield pa.record_batch(columns)

    ranked = texts.mapInArrow(
        look_up_ranks, f"key {KEY_TYPE}, ranks array<int>, rare_words array<string>"
    )
    with shuffles_released(spark):
        (
            ranked.select("key", F.posexplode("rare_words").alias("position", "word"))
            .join(word_table.select("word", "ids"), "word")
            .repartition("key")
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias(
                    "rare_ids"
                )
            )
            .write.parquet(f"{work_dir}/rare-ids", compression="zstd")
        )

    piece_table = spark.sparkContext.broadcast(build_piece_table(tokenizer_json.value))

    def assemble_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the token ids of frequent and rare words in their original word order."""
        id_list_type = pa.list_(pa.int32())
        frequent_ids = frequent_words.value["ids"].cast(id_list_type).combine_chunks()
        for batch in batches:
            ranks = (
                batch["ranks"].flatten().to_numpy(zero_copy_only=False, writable=True)
            )
            rare_ids = batch["rare_ids"].flatten().cast(id_list_type)
            ranks[ranks < 0] = len(frequent_ids) + np.arange(len(rare_ids))
            ids_by_rank = pa.concat_arrays([frequent_ids, rare_ids])
            doc_offsets = np.append(
                0, np.cumsum(batch["ranks"].value_lengths().to_numpy())
            )
            for row in range(0, batch.num_rows, _SLICE_ROWS):
                bounds = doc_offsets[row : row + _SLICE_ROWS + 1]
                ids_per_word = ids_by_rank.take(ranks[bounds[0] : bounds[-1]])
                offsets = ids_per_word.offsets.to_numpy()[bounds - bounds[0]]
                packed = ids_per_word.values.to_numpy().astype("<u4")
                columns = {
                    "doc_id": batch["doc_id"].slice(row, _SLICE_ROWS),
                    "ids": pa.ListArray.from_arrays(offsets, ids_per_word.values),
                    "packed_ids": [
                        packed[start:end].tobytes() for start, end in pairwise(offsets)
                    ],
                }
                if round_trip:
                    columns["decoded"] = decode_token_ids(
                        columns["ids"], piece_table.value
                    )
                yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>, packed_ids binary"
    return (
        ranked.join(spark.read.parquet(f"{work_dir}/rare-ids"), "key", "left")
        .select("key.doc_id", "ranks", "rare_ids")
        .mapInArrow(assemble_ids, f"{schema}, decoded string" if round_trip else schema)
    )


def _select_frequent_words(word_table: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` short, repeated words with their token ids, most frequent first.

    The frequency cutoff comes from a log-scale histogram with eight buckets per doubling, which
    avoids a global sort.
    """
    is_short = F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES
    candidates = word_table.where(is_short & (F.col("uses") > 1))
    freq_bucket = F.floor(8 * F.log2("uses"))
    total_words, cutoff_bucket = 0, 0
    for bucket, n_words in sorted(
        candidates.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        total_words += n_words
        if total_words > limit:
            cutoff_bucket = bucket
            break
    frequent_words = candidates.where(freq_bucket > cutoff_bucket).toArrow()
    return frequent_words.sort_by([("uses", "descending")]).select(["word", "ids"])


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``ids`` column with its decoded ``text``, including special tokens.

    Each id is joined to the vocabulary's piece table. As in the tokenizers library, unknown ids are
    skipped and invalid UTF-8 becomes U+FFFD. Null ids are also skipped, and a null or empty array
    decodes to an empty string. Each input row gives one output row and keeps its other columns,
    but an existing ``text`` column is overwritten. Empty input gives empty output.
    """
    sc = encoded.sparkSession.sparkContext
    piece_table = sc.broadcast(
        build_piece_table(read_byte_level_tokenizer(tokenizer_path))
    )

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        slices = (
            ids.slice(row, _SLICE_ROWS) for row in range(0, len(ids), _SLICE_ROWS)
        )
        return pa.concat_arrays(
            [decode_token_ids(chunk, piece_table.value) for chunk in slices]
        )

    return encoded.withColumn("text", decode_ids("ids")).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of its ids and text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(
        documents, default_tokenizer_path(), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
