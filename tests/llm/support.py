"""Test data for the corpus tests and pure-Python reference implementations of the operators."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations, groupby

import pyarrow as pa
import pyarrow.parquet as pq

# Synthetic edge cases: nulls, blanks, duplicate rows and IDs, special characters, a very long word.
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b "),
    (None, "a row without an id"),
    (None, None),
    (903, "a repeated row"),
    (903, "a repeated row"),
    (904, "one id"),
    (904, "with two texts"),
    (
        -5,
        "nul\x00byte, 日本語　 text,\xa0 \xa0\nÉ́ 🙂 don't I'LL <|endoftext|>!! x<|endoftext|>y",
    ),
    (2**62, "x" * 70_000),
]

DOCUMENT_COLUMNS = {
    "doc_id": "int64",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "int64",
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "node",
    "ids",
    "position",
    "spans",
    "slice",
    "mentions",
    "found",
)


def sample_folder(size="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def sample_rows(table, *columns, size="sf0.01"):
    rows = pq.read_table(f"{sample_folder(size)}/{table}.parquet").to_pylist()
    return [tuple(row[name] for name in columns) for row in rows]


def make_df(spark, rows, **types):
    """Build a DataFrame from tuples, coalesced to three partitions, with conflicting columns added."""
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), "string")
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def make_documents_df(spark, rows):
    return make_df(spark, rows, doc_id="int64", text="string")


def make_full_documents_df(spark, rows):
    return make_df(spark, rows, **DOCUMENT_COLUMNS)


def to_multiset(df, *columns):
    """Collect a DataFrame into a multiset of tuples, converting arrays to tuples."""
    rows = df.select(*columns or "*").collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def sha256(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def generate_text(seed, n_words, vocab_size=5000):
    """Return a list of synthetic words sampled uniformly from the vocabulary."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_duplicate_groups(rows, size, threshold_pct=80):
    """Return (doc_id, shingle count, minimum doc_id of its near-duplicate group) for each row."""
    shingle_ids = {}
    shingle_sets = [
        {shingle_ids.setdefault(s, len(shingle_ids)) for s in get_shingles(t, size)}
        for _, t in rows
    ]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        smaller, larger = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if (
            smaller
            and 100 * smaller >= threshold_pct * larger
            and groups[a] is not groups[b]
        ):
            overlap = len(shingle_sets[a] & shingle_sets[b])
            if 100 * overlap >= threshold_pct * (smaller + larger - overlap):
                merged = groups[a] | groups[b]
                for index in merged:
                    groups[index] = merged
    min_ids = [
        min({rows[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def brute_force_contamination(rows, items, window=10, containment=1.0):
    """Return (doc_id, word count, matched word count, item IDs) per row, by exhaustive search."""

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def is_match(pattern, span):
        offsets = range(max(len(pattern) - 2, 1))
        shared_trigrams = sum(pattern[i : i + 3] == span[i : i + 3] for i in offsets)
        return shared_trigrams >= containment * len(offsets)

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, 1)) if words else ():
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )

    results = []
    for doc_id, text in rows:
        words = tuple(tokenize(text))
        matched_positions = set()
        matched_ids = set()
        for length in {len(pattern) for pattern in ngram_index}:
            for start in range(len(words) - length + 1):
                span = words[start : start + length]
                for pattern in (
                    ngram_index if containment < 1 else ngram_index.keys() & {span}
                ):
                    if len(pattern) == length and is_match(pattern, span):
                        matched_positions.update(range(start, start + length))
                        matched_ids |= ngram_index[pattern]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(matched_ids - {None})),
            )
        )
    return results


def brute_force_kept_words(rows, window):
    """Return (doc_id, word count, kept words) per row, after removing previously seen n-grams."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = b" ".join(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, text] = (doc_id, len(words), kept_words)
    return [results[row] for row in rows]


def merkle_leaf_hash(row):
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def fold(node_hash, proof):
    for left, right in proof:
        node_hash = sha256("".join([*left, node_hash, *right]))
    return node_hash


def reference_merkle_proofs(rows, fan_out=16):
    """Return the Merkle root and (row, subroot, proof) per row, building trees level by level."""

    def build_tree(level):
        proofs, leaves_per_node = [[] for _ in level], 1
        while len(level) > 1:
            groups = [level[i : i + fan_out] for i in range(0, len(level), fan_out)]
            for leaf_index, proof in enumerate(proofs):
                group_index, offset = divmod(leaf_index // leaves_per_node, fan_out)
                proof.append(
                    (groups[group_index][:offset], groups[group_index][offset + 1 :])
                )
            level, leaves_per_node = [
                sha256("".join(group)) for group in groups
            ], leaves_per_node * fan_out
        return level[0], proofs

    def sort_key(row):
        source_key = row[3] is not None, (row[3] or "").encode()
        return source_key, row[0] is not None, row[0] or 0, merkle_leaf_hash(row)

    rows_by_source = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[3])
    ]
    trees = [
        build_tree([merkle_leaf_hash(row) for row in source_rows])
        for source_rows in rows_by_source
    ]
    root, top_proofs = build_tree([subroot for subroot, _ in trees])
    return root, [
        (row, subroot, proof + top_proof)
        for source_rows, (subroot, proofs), top_proof in zip(
            rows_by_source, trees, top_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]
