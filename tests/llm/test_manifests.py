"""Test Merkle manifests against a pure-Python reference tree, on synthetic rows."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from runledger.llm import manifests
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    fold,
    make_full_documents_df,
    merkle_leaf_hash,
    reference_merkle_proofs,
)


def as_tuples(proof):
    return tuple((tuple(left), tuple(right)) for left, right in proof)


@pytest.mark.parametrize(
    ("fan_out", "sizes"),
    [(16, [1, 2, 16, 17, 256, 257]), (2, [1, 3, 4, 5, 1, 1]), (3, [])],
)
def test_inclusion_proofs_match_reference(spark, as_if_large, tmp_path, fan_out, sizes):
    # These source names sort differently in UTF-8 byte order than in UTF-16 or collation order.
    source_names = ["a", "", "B", "🙂", "￮", "é"]
    sources = [name for name, size in zip(source_names, sizes) for _ in range(size)]
    rows = [
        (n * 37 % 1000 - 9, f"text {n}", "en", name, n)
        for n, name in enumerate(sources)
    ]
    rows += [(*row, None, None, None) for row in EDGE_CASE_DOCUMENTS]

    documents_df = make_full_documents_df(spark, rows)
    manifest = manifests.build_manifest(documents_df, f"{tmp_path}/m", fan_out=fan_out)
    root, expected = reference_merkle_proofs(rows, fan_out)
    assert (manifest.root, manifest.n_leaves) == (root, len(rows))
    assert manifests.read_manifest(spark, f"{tmp_path}/m") == manifest

    root_col = manifests.compute_root_from_proof(F.col("leaf"), F.col("proof"))
    proofs = (
        manifests.build_inclusion_proofs(spark, manifest)
        .withColumn("folded", root_col)
        .collect()
    )
    assert {row.folded for row in proofs} == {root}
    assert Counter(
        (r.doc_id, r.leaf, r.subroot, as_tuples(r.proof)) for r in proofs
    ) == Counter(
        (row[0], merkle_leaf_hash(row), subroot, as_tuples(proof))
        for row, subroot, proof in expected
    )


def test_only_unchanged_rows_are_verified(spark, as_if_large):
    rows = [(n, f"text {n}", "en", f"source {n % 3}", None) for n in range(40)]
    rows += [(50, "twice", "en", "a", 5)] * 2 + [(None, "no id", None, None, None)]
    manifest = manifests.build_manifest(make_full_documents_df(spark, rows), fan_out=4)
    changed_rows = [
        (1, "Text 1", "en", "source 1", None),
        (2, "text 2", "en", "source 0", None),
        (3, "text 3", "", "source 0en", None),
        (4, "text 4", "en", "source 1", 0),
    ]
    unmatched_rows = [
        (50, "other", "en", "a", 5),
        (None, "", None, None, None),
        (99, "new", "en", "a", 3),
    ]

    documents_df = make_full_documents_df(
        spark, rows[5:] + changed_rows + unmatched_rows
    )
    actual = manifests.verify_documents(documents_df, manifest).collect()
    assert Counter(row.doc_id for row in actual if row.verified) == Counter(
        r[0] for r in rows[5:]
    )
    proofs_by_id = {
        row[0]: proof for row, _, proof in reference_merkle_proofs(rows, 4)[1]
    }
    assert {row.doc_id: row.folded_root for row in actual if not row.verified} == {
        **{
            row[0]: fold(merkle_leaf_hash(row), proofs_by_id[row[0]])
            for row in changed_rows
        },
        **{row[0]: None for row in unmatched_rows},
    }


def test_manifest_diff_reports_added_changed_and_removed_rows(spark, as_if_large):
    def make_row(doc_id, source, text="text"):
        return doc_id, text, "en", source, None

    common_rows = [
        *(make_row(n, "large") for n in range(10)),
        make_row(1, "lone"),
        make_row(None, None),
        make_row(7, "twice"),
    ]
    old_rows = [
        *common_rows,
        make_row(20, "large"),
        make_row(21, "large"),
        make_row(7, "twice"),
        make_row(3, "gone"),
    ]
    new_rows = [
        *common_rows,
        make_row(20, "large", None),
        make_row(21, "moved"),
        make_row(None, None, ""),
        make_row(5, "large"),
    ]
    old_manifest, new_manifest = (
        manifests.build_manifest(make_full_documents_df(spark, rows), fan_out=4)
        for rows in (old_rows, new_rows)
    )
    assert Counter(
        manifests.compare_manifests(spark, old_manifest, new_manifest).collect()
    ) == Counter(
        [
            ("large", 5, 0, 1, "added"),
            ("large", 20, 1, 1, "changed"),
            ("large", 21, 1, 0, "removed"),
            ("moved", 21, 0, 1, "added"),
            ("twice", 7, 1, 0, "removed"),
            ("gone", 3, 1, 0, "removed"),
            (None, None, 0, 1, "added"),
        ]
    )
    assert manifests.compare_manifests(spark, new_manifest, new_manifest).isEmpty()
    with pytest.raises(ValueError, match="fan-out"):
        manifests.compare_manifests(
            spark, old_manifest, replace(new_manifest, fan_out=16)
        )


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    row = (1, None, None, None, None)
    single_row_df = make_full_documents_df(spark, [row])
    empty_df = make_full_documents_df(spark, [])
    single_manifest = manifests.build_manifest(single_row_df)
    empty_manifest = manifests.build_manifest(empty_df)
    assert (single_manifest.root, empty_manifest.root) == (merkle_leaf_hash(row), None)
    (result,) = manifests.verify_documents(single_row_df, single_manifest).collect()
    assert (result.proof, result.verified) == ([], True)
    assert [
        result.verified
        for result in manifests.verify_documents(
            single_row_df, empty_manifest
        ).collect()
    ] == [False]
    assert manifests.build_inclusion_proofs(spark, empty_manifest).collect() == []
    assert manifests.compare_manifests(
        spark, single_manifest, empty_manifest
    ).collect() == [(None, 1, 1, 0, "removed")]
