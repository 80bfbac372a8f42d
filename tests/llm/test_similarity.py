"""Test fingerprints and near-duplicate grouping against exact sets, mostly on synthetic text."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as budget
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runledger.llm import fingerprints, near_duplicates
from runledger.llm.corpus import compute_shingle_sets
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_documents_df,
    brute_force_duplicate_groups,
    generate_text,
    sample_folder,
    sample_rows,
    get_shingles,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "\x00",
    "é",
    "É",
    " ",
    " ",
    "\n",
    "\xa0",
    "abcdefgh",
    "abcdefgh" * 4,
]


@budget(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, size):
    hashed_sets = [
        hashes.tolist()
        for hashes in compute_shingle_sets(pa.array(texts, "string"), size)
    ]
    exact_sets = [get_shingles(text, size) for text in texts]
    assert all(hashes == sorted(set(hashes)) for hashes in hashed_sets)
    overlaps = [len(set(a) & set(b)) for a in hashed_sets for b in hashed_sets]
    assert overlaps == [len(a & b) for a in exact_sets for b in exact_sets]


def compute_estimates(spark, pairs):
    texts_df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    a, b = F.col("a"), F.col("b")
    sketches_df = texts_df.select(
        fingerprints.compute_sketch(a).alias("a"),
        fingerprints.compute_sketch(b).alias("b"),
    )
    similarity_cols = [
        fingerprints.estimate_jaccard(a, b),
        fingerprints.estimate_containment(a, b),
    ]
    return sketches_df.select(
        *similarity_cols, fingerprints.distinct_shingles(a)
    ).collect()


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        ("a b c d e f", "A  b c d e f\ng h"),
        ("a b", "a b"),
        ("a b", "a b c"),
        (None, " "),
        ("a", None),
    ]
    assert compute_estimates(spark, pairs) == [
        (0.5, 1, 2),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 0),
        (0, 0, 1),
    ]


def test_null_sketch_propagates_null(spark):
    pairs = [(None, [1]), ([1], None), ([], None), (None, None)]
    a, b = F.col("a"), F.col("b")
    result_df = spark.createDataFrame(pairs, "a array<long>, b array<long>").select(
        fingerprints.union_sketches(a, b),
        fingerprints.estimate_jaccard(a, b),
        fingerprints.estimate_containment(a, b),
    )
    assert result_df.collect() == [(None, None, None)] * len(pairs)


def test_estimates_are_unbiased_for_large_sets(spark):
    texts = [generate_text(seed, 6000) for seed in range(40)]
    estimates = compute_estimates(
        spark, [(" ".join(w[:4000]), " ".join(w[1000:])) for w in texts]
    )
    assert np.mean(estimates, axis=0) == pytest.approx([0.5, 0.75, 4000], rel=0.05)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(1, 3004)
    chunks = [
        (None, " ".join(words[offset : offset + 104])) for offset in range(0, 3000, 100)
    ] + [(2, None)]
    sketches_df = fingerprints.fingerprint_documents(make_documents_df(spark, chunks))
    full_sketch = compute_shingle_sets(pa.array([" ".join(words)]), 5)[0][
        : fingerprints.SKETCH_SIZE
    ]
    merged_df = fingerprints.merge_sketches_by_key(sketches_df, ["doc_id"])
    assert to_multiset(merged_df) == Counter([(None, tuple(full_sketch)), (2, ())])


def test_fingerprinting_handles_edge_case_rows_and_empty_input(spark):
    result_df = fingerprints.fingerprint_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    )
    expected = [
        (doc_id, len(get_shingles(text, 5))) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert to_multiset(result_df, "doc_id", "distinct_shingles") == Counter(expected)
    assert (
        fingerprints.fingerprint_documents(make_documents_df(spark, [])).collect() == []
    )


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_minhash_collision_rate_matches_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(-(2**63), 2**63, (100, size))
    full_signatures = near_duplicates.compute_minhash_signatures(list(np.sort(hashes)))
    subset_signatures = near_duplicates.compute_minhash_signatures(
        list(np.sort(hashes[:, size // 5 :]))
    )
    assert np.isin(full_signatures[0], hashes[0]).all()
    assert (full_signatures == subset_signatures).mean() == pytest.approx(
        0.8, abs=0.015
    )


def test_groups_match_brute_force(spark, as_if_large):
    rng, texts = random.Random(4), []
    for seed in range(6):
        for _ in range(40):
            words = generate_text(seed, 60)
            for _ in range(rng.randrange(1, 6)):
                words[rng.randrange(0, 60, 6)] = f"edit{rng.randrange(2)}"
            texts.append(words)
    texts += [
        generate_text(50, 400)[start : start + 100] for start in range(0, 300, 10)
    ]
    texts += [generate_text(60, 40) + generate_text(100 + n, n % 16) for n in range(80)]
    texts += [
        [*"abcde"],
        [*"abcdef"],
        [*"pqrs"],
        [*"pqrst"],
        ["Word"],
        ["wORD"],
        ["É"],
        ["é"],
    ]
    texts += [generate_text(70, 40_000), generate_text(70, 39_000)]
    rng.shuffle(texts)
    rows = [(n, " ".join(words)) for n, words in enumerate(texts)]
    rows += [*EDGE_CASE_DOCUMENTS, (None, rows[0][1])]

    actual = near_duplicates.group_near_duplicates(
        make_documents_df(spark, rows), 2
    ).collect()
    expected = brute_force_duplicate_groups(rows, 2)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in actual) == Counter(
        expected
    )
    expected_kept_ids = Counter(
        doc_id for doc_id, _, component_id in expected if doc_id == component_id
    ) - Counter([903])
    assert Counter(row.doc_id for row in actual if row.kept) == expected_kept_ids


def test_prefix_filter_skips_boilerplate_and_same_component_pairs(spark):
    boilerplate_rows = [
        (n, n, [*range(70), *range(100 * n, 100 * n + 15)]) for n in range(1, 200)
    ]
    same_component_rows = [(n, 1000, [*range(-80, 0)]) for n in range(1000, 1200)]
    missed_duplicate_rows = [(5000, 5000, boilerplate_rows[0][2][:-2])]
    nodes_df = spark.createDataFrame(
        boilerplate_rows + same_component_rows + missed_duplicate_rows,
        "node long, label long, shingles array<long>",
    )
    candidates_df = near_duplicates._prefix_candidates(nodes_df, Fraction(4, 5))
    assert to_multiset(candidates_df, "source", "target") == Counter([(1, 5000)])


def test_prefix_filter_prunes_most_pairs_just_below_threshold(spark):
    rng = random.Random(6)
    hashes = [rng.getrandbits(63) for _ in range(120)]
    sets = [set(rng.sample(hashes, 100)) for _ in range(120)]
    rows = [(node_id, node_id, list(shingles)) for node_id, shingles in enumerate(sets)]
    nodes_df = spark.createDataFrame(
        rows, "node long, label long, shingles array<long>"
    )
    candidates = set(
        to_multiset(
            near_duplicates._prefix_candidates(nodes_df, Fraction(4, 5)),
            "source",
            "target",
        )
    )
    true_pairs = {
        (a, b) for a in range(120) for b in range(a) if len(sets[a] & sets[b]) >= 89
    }
    assert true_pairs and true_pairs <= candidates and len(candidates) < 700


def test_texts_with_shared_paragraphs_yield_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(7)
    paragraphs = [" ".join(generate_text(seed, 25, 10**6)) for seed in range(100)]
    selections = [sorted(rng.sample(range(100), 76)) for _ in range(240)]
    selections += [
        indices[n_dropped:] for n_dropped, indices in enumerate(selections[-20:], 1)
    ]
    rows = [
        (doc_id, " ".join(paragraphs[i] for i in indices))
        for doc_id, indices in enumerate(selections)
    ]
    original_prefix_candidates = near_duplicates._prefix_candidates
    candidate_counts = []

    def spy_on_prefix_candidates(*args):
        candidates_df = original_prefix_candidates(*args).checkpoint()
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(near_duplicates, "_prefix_candidates", spy_on_prefix_candidates)
    monkeypatch.setattr(near_duplicates, "_SETS_PER_LANE", 50)
    result_df = near_duplicates.group_near_duplicates(make_documents_df(spark, rows), 2)
    expected = brute_force_duplicate_groups(rows, 2)
    assert to_multiset(result_df, "doc_id", "n_shingles", "component_id") == Counter(
        expected
    )
    assert sum(
        doc_id != component_id for doc_id, _, component_id in expected
    ) > 10 and candidate_counts[0] < len(rows)


@pytest.mark.parametrize("size", [9, 90, 900, 9000])
def test_summary_filter_has_no_false_negatives_at_threshold(spark, size):
    summary_fields = near_duplicates.PARITY_COLUMNS + near_duplicates.MINHASH_COLUMNS
    hashes = np.random.default_rng(size).integers(
        -(2**63), 2**63, (500, size * 10 // 9)
    )
    columns = {
        name: [
            dict(
                zip(
                    summary_fields,
                    near_duplicates.compute_set_summary(shingles).tolist(),
                )
            )
            for shingles in sets
        ]
        for name, sets in {"a": hashes[:, :size], "b": hashes[:, -size:]}.items()
    }
    a, b = F.col("a"), F.col("b")
    passes_filter = near_duplicates._passes_summary_filter(
        a, b, b, F.lit(2 * size), Fraction(4, 5)
    )
    assert spark.createDataFrame(pa.table(columns)).where(passes_filter).count() == 500


def test_groups_on_sample_data_match_brute_force(spark):
    expected = brute_force_duplicate_groups(
        sample_rows("documents", "doc_id", "text"), 2
    )
    result_df = near_duplicates.near_duplicate_groups(spark, sample_folder())
    assert to_multiset(result_df) == Counter(
        (*row, row[0] == row[2]) for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        near_duplicates.group_near_duplicates(make_documents_df(spark, [])).collect()
        == []
    )
