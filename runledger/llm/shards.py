"""Uniform shuffling into exact-size shards using a hypergeometric communication matrix.

Random assignment gives uneven shard sizes, and round-robin assignment is not random. Instead, the
number of rows each source partition sends to each target partition is sampled up front, from the
distribution it would have under a uniform permutation of all rows (Gustedt, 2008). Then:

1. each source partition permutes its rows and splits them into runs of the sampled lengths;
2. the runs are exchanged, which is the only Spark shuffle;
3. each target partition permutes the rows it receives.

Every row order is then equally likely. A target partition (the ``piece`` column) is a slice of a
shard no larger than an average source partition, so even a multi-terabyte shard is built by many
tasks.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.sources.storage import materialize

DEFAULT_NUM_SHARDS = 40

# Per-document storage overhead: the id and the text length.
HEADER_BYTES = 16

# ``monotonically_increasing_id`` stores the partition id above this many low bits.
_RANK_BITS = 33


def sample_multivariate_hypergeometric(
    counts: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n`` items without replacement from ``counts`` and return the count per category.

    NumPy's sampler is limited to a billion items. This one takes a binomial sample, then corrects
    the small surplus or shortfall the same way. Every step treats all items equally, so the result
    is exactly hypergeometric.
    """
    sampled = np.zeros_like(counts)
    while shortfall := n - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def sample_allocation_row(
    source_index: int, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target partitions that one source partition sends to, and the row count for each.

    The range of sources is repeatedly bisected, and the first half samples its allocation from the
    total for both halves. Each sample is seeded by its range, so all tasks agree on one matrix with
    exact row and column sums. The matrix is never materialized: each task samples only along its
    own bisection path.
    """
    targets = np.arange(len(target_sizes))
    counts = target_sizes
    start, stop = 0, len(source_sizes)
    while stop - start > 1:
        mid = (start + stop) // 2
        rng = np.random.default_rng([seed % 2**64, start, stop])
        left_counts = sample_multivariate_hypergeometric(
            counts, int(source_sizes[start:mid].sum()), rng
        )
        if source_index < mid:
            counts, stop = left_counts, mid
        else:
            counts, start = counts - left_counts, mid
        targets = targets[counts > 0]
        counts = counts[counts > 0]
    return targets, counts


def shuffle_into_shards(
    df: DataFrame, n_shards: int = DEFAULT_NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, following a uniform random permutation.

    Slots are contiguous from 0, and the first shards have at most one more row than the rest. Each
    output partition holds consecutive slots of one shard, in order. The result is deterministic for
    a given seed and input partitioning, even if an executor is lost.

    Assignment does not depend on column values, so nulls, empty or very long texts and duplicate
    rows are treated like any other row, and duplicates are not colocated. All columns are preserved
    regardless of name, except that an existing ``shard`` or ``slot`` is overwritten. With fewer rows
    than shards, the last shards are empty. Empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}.")

    # Materialize the first permutation because the matrix is only valid for these exact partitions.
    permuted_df = materialize(
        df.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")
        )
        .sortWithinPartitions(F.xxhash64(F.lit(seed), F.lit("before"), "place"))
        .withColumn("place", F.monotonically_increasing_id()),
        "permuted",
    )
    # Only one count per partition is collected to the driver.
    counts = permuted_df.groupBy(F.shiftright("place", _RANK_BITS)).count().collect()
    source_ids, source_sizes = np.array(sorted(counts), np.int64).reshape(-1, 2).T

    # Target p belongs to shard p % n_shards, so remainder rows are spread round-robin over shards.
    n_targets = n_shards * max(-(-len(source_ids) // n_shards), 1)
    base_size, remainder = divmod(int(source_sizes.sum()), n_targets)

    @F.arrow_udf("int")
    def assign_target_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        target_sizes = base_size + (np.arange(n_targets) < remainder)

        @lru_cache(maxsize=2)
        def get_target_runs(source_index: int) -> tuple[np.ndarray, np.ndarray]:
            targets, run_lengths = sample_allocation_row(
                source_index, source_sizes, target_sizes, seed
            )
            return targets, np.cumsum(run_lengths)

        for row_ids in batches:
            partition_ids, ranks = np.divmod(row_ids.to_numpy(), 1 << _RANK_BITS)
            assignments = np.empty(len(ranks), np.int32)
            for partition_id in np.unique(partition_ids):
                targets, run_ends = get_target_runs(
                    int(np.searchsorted(source_ids, partition_id))
                )
                mask = partition_ids == partition_id
                assignments[mask] = targets[
                    np.searchsorted(run_ends, ranks[mask], side="right")
                ]
            yield pa.array(assignments)

    shard = F.col("piece") % n_shards
    index_in_shard = F.floor(F.col("piece") / n_shards)
    n_extra_rows = remainder // n_shards + (shard < remainder % n_shards).cast("long")
    first_slot = index_in_shard * base_size + F.least(index_in_shard, n_extra_rows)
    shuffle_window = Window.partitionBy("piece").orderBy("lot", "place")
    output_row = F.col("row").withField("shard", shard).withField("slot", F.col("slot"))
    return (
        permuted_df.withColumn("piece", assign_target_partition("place"))
        .repartitionById(n_targets, "piece")
        .withColumn("lot", F.xxhash64(F.lit(seed), F.lit("after"), "place"))
        .withColumn("slot", first_slot + F.row_number().over(shuffle_window) - 1)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    df: DataFrame, path: str, n_shards: int = DEFAULT_NUM_SHARDS, seed: int = 0
) -> None:
    """Shuffle the rows and write them as Parquet, partitioned into ``shard=N`` directories.

    Reading a shard's files in name order yields its rows in slot order. See ``shuffle_into_shards``
    for how rows are assigned. Fails if ``path`` already exists.
    """
    shuffled_df = shuffle_into_shards(df, n_shards, seed)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position among 40 shards of equal row count.

    A null text counts as zero bytes. ``grown_shard`` is null because adding a shard requires a full
    reshuffle.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(documents).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
