"""Key lookups in large tables that avoid a full scan.

Session ids are hashes, so Parquet min/max statistics cannot prune on them. Tables that are queried
by such a key are written with a Parquet Bloom filter on it. A short key list is then pushed down to
the scan, which reads only the row groups that contain one of the keys.

Joining on many keys would shuffle the whole table, including its text columns. Large key sets are
therefore built into a separate Bloom filter, which prefilters the rows without a shuffle.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.sources.storage import materialize

# Maximum keys in an IN filter. Larger sets would match most row groups anyway, so they use a join.
MAX_LISTED_KEYS = 1_000

# A row group is read if any listed key passes its Bloom filter, so the rate must be very low.
FALSE_POSITIVE_RATE = 1e-6

# Maximum 64-bit words in a BloomFilter. With 2 million keys, the false positive rate is about 1%.
SIEVE_WORDS = 1 << 19


def bloom_filter_options(key: str) -> dict[str, str]:
    """Return Parquet write options for a Bloom filter on ``key``, sized per row group."""
    return {
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.fpp#{key}": str(FALSE_POSITIVE_RATE),
        f"parquet.bloom.filter.candidates.number#{key}": "11",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(1 << 22),
    }


class BloomFilter:
    """A Bloom filter on the ``key`` columns, materialized as a table of bounded size.

    There are no false negatives, and the false positive rate grows with the number of keys.
    Rows with equal keys always get the same result, and null is treated as a regular value.
    """

    def __init__(self, keys_df: DataFrame, key: Sequence[str | Column]):
        self._key = key
        word_index, mask = self._place(key)
        words_df = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = materialize(words_df, "sieve")

    def passing(
        self, rows: DataFrame, key: Sequence[str | Column] | None = None
    ) -> DataFrame:
        """Return the rows that may match. ``key`` defaults to the filter's own key columns."""
        return self._sifted(rows, key or self._key, "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._sifted(rows, self._key, "left_anti")

    def _sifted(
        self, rows: DataFrame, key: Sequence[str | Column], how: str
    ) -> DataFrame:
        word_index, mask = self._place(key)
        is_set = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
        return rows.join(F.broadcast(self._words), is_set, how)

    @staticmethod
    def _place(key: Sequence[str | Column]) -> tuple[Column, Column]:
        """Return a key's word index and the mask of its three bits within that word."""
        key_hash = F.xxhash64(*key)
        bits = [bit_mask(F.shiftright(key_hash, shift)) for shift in (40, 46, 52)]
        return F.pmod(key_hash, F.lit(SIEVE_WORDS)), bits[0].bitwiseOR(
            bits[1]
        ).bitwiseOR(bits[2])


def bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with only bit ``number`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )


class KeyLookup:
    """A reusable set of keys to look up in tables. Falsy when empty.

    The lookup key is the first column of ``keys_df``. Additional columns only mitigate hot-key
    skew when a join is needed; the searched rows must then have those columns too.
    """

    def __init__(self, keys_df: DataFrame):
        self._keys = keys_df
        self._name = keys_df.columns[0]
        keys = [
            key
            for (key,) in keys_df.select(self._name)
            .distinct()
            .take(MAX_LISTED_KEYS + 1)
        ]
        self._listed = keys if len(keys) <= MAX_LISTED_KEYS else None

    def __bool__(self) -> bool:
        return self._listed != []

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter(self._keys, [self._name])

    def narrow(self, rows: DataFrame, column: str | None = None) -> DataFrame:
        """Prefilter rows for a caller that does its own join. False positives may remain."""
        if self._listed is None:
            return self._sieve.passing(rows, [column or self._name])
        return rows.where(F.col(column or self._name).isin(self._listed))

    def find(self, rows: DataFrame, column: str | None = None) -> DataFrame:
        """Return the rows whose ``column`` (by default, the key column) matches one of the keys."""
        if self._listed is not None:
            return self.narrow(rows, column)
        keys_df = self._keys.withColumnRenamed(self._name, column or self._name)
        return rows.join(keys_df, keys_df.columns, "left_semi").select(rows.columns)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows that are too wide to shuffle into matched and unmatched DataFrames.

        The Bloom filter's false positives go into a second filter, and only the few rows that pass
        both are joined. This reads the key column eagerly, so the source data must not change
        until the results are consumed.
        """
        if self._listed is not None:
            is_listed = F.col(self._name).isin(self._listed)
            return rows.where(is_listed), rows.where(~is_listed.eqNullSafe(True))
        candidates_df = self.narrow(rows)
        false_positives = (
            candidates_df.select(self._name)
            .distinct()
            .join(self._keys, self._name, "left_anti")
        )
        false_positives = BloomFilter(false_positives, [self._name])
        ambiguous_df = false_positives.passing(candidates_df)
        unmatched_df = ambiguous_df.join(self._keys, self._keys.columns, "left_anti")
        return (
            false_positives.stopped(candidates_df).unionByName(self.find(ambiguous_df)),
            self._sieve.stopped(rows).unionByName(unmatched_df),
        )
