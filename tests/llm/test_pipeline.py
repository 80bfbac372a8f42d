"""Test each corpus pipeline stage on the sample data plus synthetic rows that target that stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from runledger.llm.tokens import default_tokenizer_path
from tests.llm.support import (
    DOCUMENT_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    brute_force_contamination,
    brute_force_duplicate_groups,
    sample_folder,
    sample_rows,
    make_df,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    sample = sample_rows("documents", *DOCUMENT_COLUMNS, size="sf0.001")
    items = sample_rows("benchmark", "item_id", "text", size="sf0.001")
    english_words = [
        word
        for row in sample
        if row[2] == "en"
        for word in row[1].split()
        if word.isalpha()
    ]
    unique_texts = [" ".join(english_words[start::97]) for start in range(4)]
    injected_rows = [
        (1000, unique_texts[0]),
        (1000, unique_texts[0]),
        (1001, f"{unique_texts[0]} indeed"),
        (1002, f"{unique_texts[1]} {items[0][1]}"),
        (1003, f"{unique_texts[2]} Christopher Quist, c.quist@example.org"),
        (None, unique_texts[3]),
        (1004, " ".join(english_words[::-1] * 3)),
    ]
    rows = sample + [
        (*row, None, None, None) for row in injected_rows + EDGE_CASE_DOCUMENTS
    ]

    documents_df = make_df(spark, rows, **DOCUMENT_COLUMNS)
    outputs = {}
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        stage(spark, documents_df, sample_folder("sf0.001")).write.parquet(
            str(tmp_path / name)
        )
        documents_df = spark.read.parquet(str(tmp_path / name))
        outputs[name] = sorted(documents_df.collect(), key=lambda row: str(row.doc_id))
    ids = {
        name: [row.doc_id for row in stage_rows] for name, stage_rows in outputs.items()
    }

    assert not {900, 901, 902, 2**62} & set(ids["language_id"])
    assert len(set(ids["language_id"]) & {row[0] for row in sample}) >= 0.97 * len(
        sample
    )
    assert {row.lang for row in outputs["language_id"] if row.doc_id == 1000} == {"en"}

    groups = brute_force_duplicate_groups(
        [row[:2] for row in outputs["language_id"]], 5
    )
    assert (
        set(ids["near_dedup"])
        == {component_id for _, _, component_id in groups}
        >= {None, 1002, 1004}
    )
    assert ids["near_dedup"].count(1000) == 1 and 1001 not in ids["near_dedup"]

    contamination = brute_force_contamination(
        [row[:2] for row in outputs["near_dedup"]], items
    )
    assert ids["decontamination"] == [
        doc_id for doc_id, _, n_hit, _ in contamination if not n_hit
    ]
    assert 1002 not in ids["decontamination"]

    assert ids["decontamination"] == ids["pii"] == ids["bpe_encoding"]
    (redacted_row,) = (row for row in outputs["pii"] if row.doc_id == 1003)
    assert "quist" not in redacted_row.text.lower() and redacted_row.n_chars == len(
        redacted_row.text
    )

    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = sorted(tokenizer.encode(row.text).ids for row in outputs["pii"])
    assert sorted(row.ids for row in outputs["bpe_encoding"]) == expected


@pytest.mark.parametrize(
    "name", ["near_dedup", "decontamination", "pii", "bpe_encoding"]
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, name):
    rows = [(*row, None, None, None) for row in EDGE_CASE_DOCUMENTS]
    documents_df = make_df(spark, rows, **DOCUMENT_COLUMNS)
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents_df, sample_folder("sf0.001")
    )

    if name == "bpe_encoding":
        tokenizer = Tokenizer.from_file(default_tokenizer_path())
        expected = [
            (doc_id, tuple(tokenizer.encode(text or "").ids))
            for doc_id, text, *_ in rows
        ]
        assert to_multiset(result_df, "doc_id", "ids") == Counter(expected)
    else:
        assert result_df.dtypes == documents_df.dtypes
        assert to_multiset(result_df) == Counter(
            set(to_multiset(documents_df))
            if name == "near_dedup"
            else to_multiset(documents_df)
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        pa.schema(DOCUMENT_COLUMNS).empty_table(), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": ["a question"]}),
        tmp_path / "benchmark.parquet",
    )
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_tokens", "ids"],
        [],
    )
