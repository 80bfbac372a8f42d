"""Test token counts, BPE and token files against the tokenizers library, using synthetic text."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import settings as budget
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from runledger.llm import token_files, tokens
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_documents_df,
    generate_text,
    sample_folder,
    sample_rows,
    sha256,
)

TOKENIZER_PATH = tokens.default_tokenizer_path()
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = tokens.WordEncoder(tokens.read_byte_level_tokenizer(TOKENIZER_PATH))
EDGE_CASE_FRAGMENTS = [
    *"ab1 \n\t\r\x0b\x1c\x85\xa0  　é語'.,<|!",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def reference_greedy_pieces(word, vocabulary):
    """Count pieces by brute-force greedy longest match. Return 0 if any step finds no match."""
    count = 0
    while word:
        pieces = vocabulary.later_pieces if count else vocabulary.first_pieces
        ends = [
            end for end in range(1, min(len(word), 130) + 1) if word[:end] in pieces
        ]
        if not ends:
            return 0
        word, count = word[ends[-1] :], count + 1
    return count


@budget(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    for text, words in zip(
        texts, tokens.split_words(pa.array(texts, "string")), strict=True
    ):
        assert "".join(words.as_py()) == text
        assert ENCODER.encode(
            words.values
        ).flatten().to_pylist() == reference_token_ids(text)


def test_reference_pre_tokenizer_treats_all_alphabetic_characters_as_letters():
    letters = "".join(filter(str.isalpha, map(chr, range(0x110000))))
    assert len(REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(letters)) == 1


VOCABULARY_STRATEGY = st.frozensets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=14
)


@budget(max_examples=500, deadline=None, database=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abc", min_size=1, max_size=12).map(str.encode)),
)
def test_automaton_count_matches_greedy_reference(first_pieces, later_pieces, words):
    vocabulary = tokens.Vocabulary(
        first_pieces | {b"a"}, later_pieces | {b"b"}, tokens.WORD_PIECE_WORD_PATTERN
    )
    automaton = tokens.build_automaton(vocabulary)
    for word in words:
        assert tokens.count_pieces(word, *automaton) == reference_greedy_pieces(
            word, vocabulary
        )


def test_token_counts_match_word_piece_tokenizer(spark, tmp_path):
    pieces = [
        "[UNK]",
        ",",
        "a",
        "ab",
        "abcab",
        "é",
        "##b",
        "##c",
        "##cab",
        "##cabé",
        "##é",
        "row",
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces), encoding="utf-8")
    tokenizer = Tokenizer(
        models.WordPiece({piece: token_id for token_id, piece in enumerate(pieces)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    rng = random.Random(2)
    fragments = ["a", " a", " ab", "b", "c", "cab", "é", ",", "\n", "—"]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(100)
    ] + EDGE_CASE_DOCUMENTS

    vocabulary = tokens.read_vocabulary(str(tmp_path / "vocab.txt"))
    counts_df = tokens.count_tokens(make_documents_df(spark, rows), vocabulary)
    encoded = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in rows]
    expected = [(doc_id, len(ids), ids.count(0)) for doc_id, ids in encoded]
    assert to_multiset(counts_df, "doc_id", "n_tokens", "n_unknown") == Counter(
        expected
    )
    assert tokens.count_tokens(make_documents_df(spark, []), vocabulary).collect() == []


def test_token_counts_on_sample_data(spark):
    vocabulary = tokens.read_vocabulary(TOKENIZER_PATH)
    expected = []
    for doc_id, text in sample_rows("documents", "doc_id", "text", size="sf0.001"):
        words = regex.findall(tokens.BYTE_LEVEL_WORD_PATTERN, text)
        n_tokens = sum(
            reference_greedy_pieces(word.encode(), vocabulary) for word in words
        )
        expected.append((doc_id, len(words), n_tokens, 0))
    assert to_multiset(
        tokens.document_token_counts(spark, sample_folder("sf0.001"))
    ) == Counter(expected)


@pytest.mark.parametrize("frequent_words", [0, 20])
def test_encode_decode_round_trip_on_edge_cases(spark, as_if_large, frequent_words):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, " ".join(generate_text(n, n, 2 + n))) for n in range(300)),
    ]
    encoded_df = tokens.encode_documents(
        make_documents_df(spark, rows), TOKENIZER_PATH, frequent_words
    )
    decoded_df = tokens.decode_documents(
        encoded_df.withColumn("row", encoded_df.ids), TOKENIZER_PATH
    )
    expected = [
        (
            n,
            tuple(reference_token_ids(text)),
            pack_ids(reference_token_ids(text)),
            text or "",
        )
        for n, text in rows
    ]
    assert to_multiset(decoded_df, "doc_id", "row", "packed_ids", "text") == Counter(
        expected
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(3)
    candidate_ids = [*range(90, 260), 50256, 60000]
    rows = [(rng.choices(candidate_ids, k=rng.randrange(30)),) for _ in range(200)]
    encoded_df = spark.createDataFrame(
        [*rows, (None,), ([None, 64],)], "ids array<int>"
    ).coalesce(2)
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for (ids,) in rows
    ] + ["", "a"]
    assert to_multiset(tokens.decode_documents(encoded_df, TOKENIZER_PATH)) == Counter(
        (text,) for text in expected
    )


def test_bpe_round_trip_on_sample_data(spark):
    expected = [
        (
            doc_id,
            len(reference_token_ids(text)),
            sha256(pack_ids(reference_token_ids(text))),
            sha256(text),
        )
        for doc_id, text in sample_rows("documents", "doc_id", "text", size="sf0.001")
    ]
    assert to_multiset(
        tokens.bpe_round_trip(spark, sample_folder("sf0.001"))
    ) == Counter(expected)


def test_empty_input_produces_no_tokens(spark, tmp_path):
    encoded_df = tokens.encode_documents(make_documents_df(spark, []), TOKENIZER_PATH)
    assert tokens.decode_documents(encoded_df, TOKENIZER_PATH).collect() == []
    token_files.write_token_files(
        make_documents_df(spark, []), str(tmp_path), TOKENIZER_PATH
    )
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        tokens.read_byte_level_tokenizer(
            os.path.join(os.path.dirname(TOKENIZER_PATH), "word_bpe_49k.json")
        )


@budget(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**32 - 1), min_size=1, max_size=40),
    st.integers(1, 1200),
    st.sampled_from([0, 50, 97.5, 100]),
)
def test_pack_unpack_blocks_round_trip(values, length, percentile):
    ids = np.random.default_rng(length).choice(np.array(values, np.uint32), length)
    data, sizes = token_files.pack_blocks(ids, percentile)
    assert sizes.sum() == len(data)
    assert np.array_equal(
        token_files.unpack_blocks(data, np.cumsum(sizes) - sizes)[:length], ids
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    ids = 1000 + np.arange(256) % 8
    ids[9] = 1000 + (5 << 20)
    data, _ = token_files.pack_blocks(ids)
    assert data[:11] == pack_ids([1000]) + bytes([3, 1, 9]) + pack_ids([5 << 17])
    assert len(data) == 11 + 3 * 32


def test_token_files_store_edge_case_documents_in_order(spark, as_if_large, tmp_path):
    rows = [*EDGE_CASE_DOCUMENTS, (7, " ".join(generate_text(7, 90_000)))]
    output_dir = tmp_path / "token files"
    token_files.write_token_files(
        make_documents_df(spark, rows), f"file://{output_dir}", TOKENIZER_PATH
    )
    (output_dir / "tokens-000000-left-by-a-lost-task.bin").write_bytes(b"half a file")

    stored_rows = sorted(
        token_files.read_token_files(spark, str(output_dir)).collect(),
        key=lambda r: r.start,
    )
    expected = [
        (doc_id, pack_ids([*reference_token_ids(text), 2])) for doc_id, text in rows
    ]
    assert Counter((row.doc_id, row.packed_ids) for row in stored_rows) == Counter(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(n for n, _ in rows if n),
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(r.packed_ids) // 4 for r in stored_rows),
    ][:-1]

    first_file = (
        spark.read.parquet(f"{output_dir}/manifest").sort("number").first().file_name
    )
    with pa.OSFile(str(output_dir / first_file)) as file:
        id_slice = token_files.TokenFile(file).read(1000, 150_000)
    assert (
        id_slice.tobytes()
        == b"".join(row.packed_ids for row in stored_rows)[4000:600_000]
    )
    with pytest.raises(ValueError, match="not a complete"):
        token_files.TokenFile(
            pa.BufferReader(Path(output_dir / first_file).read_bytes()[:-1])
        )


def test_export_token_files_on_sample_data(spark):
    expected, start = [], 0
    for doc_id, text in sorted(
        sample_rows("documents", "doc_id", "text", size="sf0.001")
    ):
        ids = [*reference_token_ids(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_ids(ids))))
        start += len(ids)
    assert to_multiset(
        token_files.export_token_files(spark, sample_folder("sf0.001"))
    ) == Counter(expected)
