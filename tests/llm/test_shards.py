"""Test that shuffling into shards gives exact shard sizes and a uniformly random permutation."""

import zlib
from collections import Counter
from itertools import permutations, product
from math import comb, prod

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runledger.llm import shards
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_documents_df,
    sample_folder,
    sample_rows,
)


def chi_square(observed, expected):
    assert observed.keys() <= expected.keys()
    return sum((observed[key] - count) ** 2 / count for key, count in expected.items())


def expected_shard_positions(n_rows, n_shards):
    return Counter((row % n_shards, row // n_shards) for row in range(n_rows))


def build_full_matrix(row_sums, column_sums, seed):
    marginals = np.array(row_sums), np.array(column_sums)
    matrix = np.zeros((len(row_sums), len(column_sums)), np.int64)
    for row_index, row in enumerate(matrix):
        column_indices, counts = shards.sample_allocation_row(
            row_index, *marginals, seed
        )
        row[column_indices] = counts
    return matrix


def test_samples_follow_multivariate_hypergeometric_distribution():
    population = np.array([5, 0, 3, 2])
    rng = np.random.default_rng(1)
    observed = Counter(
        tuple(shards.sample_multivariate_hypergeometric(population, 4, rng))
        for _ in range(8000)
    )
    expected = {
        counts: 8000 * prod(map(comb, population, counts)) / comb(10, 4)
        for counts in product(*(range(size + 1) for size in population))
        if sum(counts) == 4
    }
    assert chi_square(observed, expected) < 30


def test_allocation_matrix_distribution_matches_uniform_permutations():
    row_indices = [0, 0, 0, 2, 3, 3]
    column_indices = [0, 0, 1, 1, 2, 2]
    expected = Counter(
        tuple(sorted(zip(row_indices, order))) for order in permutations(column_indices)
    )
    observed = Counter()
    for seed in range(5 * 720):
        cells = np.ndenumerate(build_full_matrix([3, 0, 1, 2], [2, 2, 2], seed))
        observed[tuple(cell for cell, count in cells for _ in range(count))] += 1
    assert len(expected) == 15
    assert (
        chi_square(observed, {matrix: 5 * count for matrix, count in expected.items()})
        < 37
    )


def test_allocation_marginals_are_exact_for_100_billion_rows():
    row_sums = [4 * 10**10, *[10**9] * 60]
    column_sums = [10**8] * 1000
    matrix = build_full_matrix(row_sums, column_sums, seed=-3)
    assert matrix.sum(axis=1).tolist() == row_sums
    assert matrix.sum(axis=0).tolist() == column_sums
    assert matrix[0].std() == pytest.approx((10**8 * 0.4 * 0.6) ** 0.5, rel=0.1)


def test_shuffle_is_uniform_across_and_within_shards(spark, as_if_large):
    # Skewed input: one partition holds a third of the rows, and some partitions are empty.
    skewed_df = spark.range(0, 4000, 1, 1).union(
        spark.range(4000, 14_000, 1, 15).where("id < 12003")
    )
    sharded_pdf = (
        shards.shuffle_into_shards(skewed_df, 5, seed=7).toPandas().sort_values("id")
    )
    assert Counter(
        zip(sharded_pdf.shard, sharded_pdf.slot)
    ) == expected_shard_positions(12_003, 5)

    observed = Counter(
        zip(
            sharded_pdf.id * 10 // 12_003,
            sharded_pdf.shard,
            sharded_pdf.slot * 4 // 2401,
        )
    )
    assert (
        chi_square(
            observed, dict.fromkeys(product(range(10), range(5), range(4)), 60.015)
        )
        < 250
    )
    assert (sharded_pdf.shard.diff() == 0).mean() == pytest.approx(0.2, abs=0.015)
    assert (sharded_pdf.slot.diff() > 0).mean() == pytest.approx(0.5, abs=0.015)


def test_shuffle_is_deterministic_per_seed(spark):
    df = spark.range(0, 200, 1, 4)
    baseline, same_seed, other_seed = (
        to_multiset(shards.shuffle_into_shards(df, 3, seed)) for seed in (1, 1, 2)
    )
    assert baseline == same_seed and (baseline & other_seed).total() < 10


def test_shuffle_preserves_columns_of_edge_case_rows(spark):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (7, "long " * 500_000)]
    )
    documents_df = documents_df.withColumns(
        dict.fromkeys(["place", "piece", "lot"], F.lit("extra"))
    )
    sharded_df = shards.shuffle_into_shards(
        documents_df.withColumn("slot", F.lit("stale")), 20
    )
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(documents_df)
    assert to_multiset(sharded_df, "shard", "slot") == expected_shard_positions(
        len(EDGE_CASE_DOCUMENTS) + 1, 20
    )
    assert shards.shuffle_into_shards(make_documents_df(spark, [])).collect() == []


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    shards.write_shards(spark.range(0, 101, 1, 6), f"{tmp_path}/shards", 2)
    for shard, size in enumerate([51, 50]):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert (len(files), slots) == (3, [*range(size)])


def test_sharding_on_sample_data(spark):
    texts = {
        doc_id: text.encode()
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    sharded_df = shards.sharded_documents(spark, sample_folder())
    assert to_multiset(sharded_df, "shard", "slot") == expected_shard_positions(
        len(texts), 40
    )
    assert to_multiset(sharded_df.drop("shard", "slot")) == Counter(
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    )
