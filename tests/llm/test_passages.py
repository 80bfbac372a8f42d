"""Test benchmark contamination and repeat removal against brute force, mostly on synthetic text."""

import random
from collections import Counter

import pytest

from runledger.llm import decontamination, repeats
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    brute_force_contamination,
    make_documents_df,
    generate_text,
    sample_folder,
    sample_rows,
    sha256,
    make_df,
    brute_force_kept_words,
)


def make_items_df(spark, rows):
    return make_df(spark, rows, item_id="int64", text="string")


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_contamination_matches_brute_force(spark, as_if_large, containment):
    question = generate_text(1, 25)
    items = [
        (1, " ".join(question)),
        (1, " ".join(question)),
        (10, " ".join(question[10:])),
        (2, "Repeated, ROW!"),
        (3, "texts"),
        (4, "w1 w0 w1 w0 w0"),
        (5, " ".join(generate_text(5, 14, 2))),
        (6, None),
        (7, "?!"),
        (None, "without an id"),
    ]
    texts = [
        " ".join(question[:9]),
        " ".join(question[:10]),
        " ...\n".join(question[15:]).upper(),
        " ".join([*question[:12], "other", *question[13:]]),
        " ".join([*generate_text(2, 3000), *question, "and", *question[3:14]]),
        " ".join(reversed(question)),
        *(" ".join(generate_text(seed, seed, 2)) for seed in range(80)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    result_df = decontamination.find_contamination(
        make_documents_df(spark, rows),
        make_items_df(spark, items),
        min_containment=containment,
    )
    expected = brute_force_contamination(rows, items, containment=containment)
    assert to_multiset(result_df.drop("key")) == Counter(
        (*row, row[2] > 0) for row in expected
    )


def test_shared_instruction_does_not_cause_join_explosion(spark, as_if_large):
    # A naive join on n-gram windows would yield 1,000 items x 300 documents x 573 occurrences.
    instruction = " ".join(f"step{i}" for i in range(200))
    items = [(i, f"{instruction} question{i}") for i in range(1_000)]
    rows = [
        (n, f"{instruction} and " * 3 if n % 3 == 0 else "clean text")
        for n in range(900)
    ]
    result_df = decontamination.find_contamination(
        make_documents_df(spark, rows), make_items_df(spark, items)
    )
    assert to_multiset(result_df, "n_hit", "item_ids") == {
        (600, tuple(range(1_000))): 300,
        (0, ()): 600,
    }


def test_contamination_handles_empty_benchmark_or_corpus(spark):
    result_df = decontamination.find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_items_df(spark, [])
    )
    assert to_multiset(result_df.drop("key")) == Counter([(1, 2, 0, (), False)])
    result_df = decontamination.find_contamination(
        make_documents_df(spark, []), make_items_df(spark, [(1, "a")])
    )
    assert result_df.collect() == []


def test_contamination_on_sample_data_matches_brute_force(spark):
    reference_rows = brute_force_contamination(
        sample_rows("documents", "doc_id", "text"),
        sample_rows("benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids)))),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        decontamination.benchmark_contamination(spark, sample_folder())
    ) == Counter(expected)


@pytest.mark.parametrize(("min_words", "anchor_words"), [(20, 8), (9, 2)])
def test_repeat_removal_matches_brute_force(
    spark, as_if_large, min_words, anchor_words
):
    rng = random.Random(5)
    source_words = generate_text(0, 400)
    spliced_texts = [
        [
            w
            for _ in range(5)
            for w in source_words[rng.randrange(400) :][: rng.randrange(5, 35)]
        ]
        for _ in range(120)
    ]
    binary_vocab_texts = [generate_text(seed, 150, 2) for seed in range(40)]
    periodic_texts = [
        ["a"] * 19,
        ["a"] * 20,
        ["a"] * 300,
        ["a", "b", "c"] * 40,
        generate_text(9, 20_000) * 2,
    ]
    texts = [
        " ".join(words) for words in spliced_texts + binary_vocab_texts + periodic_texts
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[3]), *EDGE_CASE_DOCUMENTS]

    result_rows = repeats.remove_repeats(
        make_documents_df(spark, rows), min_words, anchor_words
    ).collect()
    actual = [
        (row.doc_id, row.n_words, tuple((row.text or "").encode().split()))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_kept_words(rows, min_words))
    assert [row.n_removed for row in result_rows] == [
        n_words - len(kept_words) for _, n_words, kept_words in actual
    ]


def test_large_periodic_texts_yield_one_span_each(spark):
    rows = [
        (1, "spam " * 2_000_000),
        (2, "one two three " * 666_667),
        (3, "spam " * 30 + "end"),
    ]
    result_df = repeats.remove_repeats(make_documents_df(spark, rows))
    assert sorted(result_df.select("doc_id", "spans", "text").collect()) == [
        (1, [(1, 2_000_000)], "spam "),
        (2, [(3, 2_000_001)], "one two three "),
        (3, [(0, 30)], "end"),
    ]


def test_passage_is_kept_once_across_duplicate_doc_ids(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_LANE_WORDS", 16)
    passage = " ".join(generate_text(1, 40))
    rows = [
        (1, f"left {passage}"),
        (1, f"{passage} right"),
        *((n, passage) for n in range(2, 9)),
    ]
    result_df = repeats.remove_repeats(make_documents_df(spark, rows))
    assert sorted(to_multiset(result_df, "doc_id", "n_removed")) == [
        (1, 0),
        *((n, 40) for n in range(1, 9)),
    ]


def test_repeat_removal_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c d"), (2, "Title\n\na  b\tc d\nEnd,  A b c\n"), (3, None)]
    actual = sorted(
        repeats.remove_repeats(make_documents_df(spark, rows), 3, 2).collect()
    )
    assert actual == [
        (1, 4, 0, [], "a b c d"),
        (2, 9, 4, [(1, 5)], "Title\n\nEnd,  A b c\n"),
        (3, 0, 0, [], None),
    ]


def test_repeat_removal_on_sample_data_matches_brute_force(spark):
    reference_rows = brute_force_kept_words(
        sample_rows("documents", "doc_id", "text"), 20
    )
    expected = [
        (doc_id, n_words, n_words - len(kept_words), sha256(b" ".join(kept_words)))
        for doc_id, n_words, kept_words in reference_rows
    ]
    assert to_multiset(repeats.repeated_passages(spark, sample_folder())) == Counter(
        expected
    )


def test_empty_input_returns_no_repeats(spark):
    assert repeats.remove_repeats(make_documents_df(spark, [])).collect() == []
