"""Compression-based language identification.

Each language is modeled by a zstandard raw-content dictionary of the word unigrams and bigrams with
the highest document frequency. A document compresses best with its own language's dictionary, which
provides the most back-references.
"""

import string
from collections.abc import Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.sources.storage import materialize, scratch_folder

UNDETERMINED = "und"

# The maximum number of labeled training rows, across all languages.
SAMPLE_DOCUMENTS = 4_000
DICTIONARY_BYTES = 1 << 16
MIN_MARGIN = 0.02

# Compress texts in chunks. Otherwise, back-references within a long text would soon outweigh
# matches against the dictionary.
PIECE_BYTES = 2048
COMPRESSION_LEVEL = 5

# Each language's n-grams are hashed into this many buckets, which split the dictionary size equally.
_SAMPLE_BUCKETS = 64

_NON_LETTERS = (string.punctuation + string.digits).encode()
_LETTERS_ONLY_TABLE = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


def _normalize_text(text: str) -> bytes:
    """Lowercase the text and collapse runs of ASCII punctuation, digits and whitespace to a space."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY_TABLE).split(), b""]
    )


def train_dictionaries(
    labeled_df: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Train one compression dictionary per ``lang``, ordered from most to least common language.

    Training uses a stratified sample of at most ``sample_documents`` rows, with an equal quota per
    language. If there are more languages than that, the rarest are dropped. Each quota is filled
    with the lowest-hash distinct texts, so duplicates count once and row order does not matter.

    Sampled texts are used in full. N-grams are ranked by document frequency, so very long texts get
    no extra weight. Rows with a null label or no letters are ignored.
    """
    text = F.col("text")
    examples_df = labeled_df.where(
        F.col("lang").isNotNull() & text.rlike(r"\p{L}")
    ).select("lang", "text", (F.xxhash64(text) / 2.0**64 + 0.5).alias("draw"))
    language_counts = (
        examples_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw").alias("texts"))
        .orderBy(F.desc("texts"), "lang")
        .take(sample_documents)
    )
    if not language_counts:
        return {}

    @F.arrow_udf("array<binary>")
    def extract_ngrams(texts: pa.Array) -> pa.Array:
        def get_distinct_ngrams(words: list[bytes]) -> list[bytes]:
            return [*{*words, *map(b" ".join, pairwise(words))}]

        ngrams = [
            get_distinct_ngrams(_normalize_text(value.as_py()).split())
            for value in texts
        ]
        return pa.array(ngrams, pa.list_(pa.binary()))

    # Downsample each language to about twice its quota first, so no task receives a whole language.
    quota = sample_documents // len(language_counts)
    sampling_rates = F.map_from_arrays(
        F.lit([lang for lang, _ in language_counts]),
        F.lit([(2 * quota + 20) / max(n_texts, 1) for _, n_texts in language_counts]),
    )
    with scratch_folder(labeled_df.sparkSession, "language-model"):
        downsampled_df = examples_df.where(
            F.col("draw") <= sampling_rates[F.col("lang")]
        ).distinct()
        downsampled_df = materialize(downsampled_df, "sample")
        sample_keys_df = (
            downsampled_df.select("lang", "draw")
            .withColumn(
                "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
            )
            .where(F.col("rank") <= quota)
        )
        bucket_window = Window.partitionBy(
            "lang", F.pmod(F.hash("phrase"), F.lit(_SAMPLE_BUCKETS))
        )
        frequency_window = bucket_window.orderBy(
            F.desc("count"), F.length("phrase"), "phrase"
        )
        entries_df = (
            downsampled_df.join(sample_keys_df, ["lang", "draw"], "left_semi")
            .select("lang", F.explode_outer(extract_ngrams("text")).alias("phrase"))
            .groupBy("lang", "phrase")
            .count()
            .withColumn("filled", F.sum(F.length("phrase") + 1).over(frequency_window))
            .where(F.col("filled") < dictionary_bytes // _SAMPLE_BUCKETS)
            .groupBy("lang")
            .agg(F.sort_array(F.collect_list(F.struct("count", "phrase")))["phrase"])
        )
        # The most frequent n-grams come last, where back-references are cheapest to encode.
        ngrams_by_lang = dict(entries_df.collect())
    return {
        lang: b" ".join([b"", *ngrams_by_lang.get(lang, []), b""])
        for lang, _ in language_counts
    }


def predict_language(
    text: Column, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> Column:
    """Predict a full text's language as a struct of ``lang_pred``, ``score`` and ``rejected``.

    The prediction is the language with the smallest compressed size, with ties going to the first
    dictionary listed. The score is the margin: the fraction of bytes saved relative to the
    runner-up, or to dictionary-free compression if there is only one language. A margin below
    ``min_margin`` is rejected. If the text is null or has no letters, or there are no dictionaries,
    the result is ``und`` with a score of 0 and is rejected.
    """
    languages = list(dictionaries)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compression_params = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL,
            source_size=PIECE_BYTES,
            dict_size=max(map(len, dictionaries.values()), default=0),
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        zstd_dicts = [
            zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            for content in dictionaries.values()
        ]
        compressors = [
            zstandard.ZstdCompressor(
                dict_data=zstd_dict, compression_params=compression_params
            )
            for zstd_dict in (
                zstd_dicts if len(zstd_dicts) > 1 else [*zstd_dicts, None]
            )
        ]

        def classify_document(document: str | None) -> tuple[str, float, bool]:
            if not languages or not any(map(str.isalpha, document or "")):
                return UNDETERMINED, 0.0, True
            data = _normalize_text(document)
            chunks = [
                data[offset : offset + PIECE_BYTES]
                for offset in range(0, len(data), PIECE_BYTES)
            ]
            sizes = [
                sum(len(compressor.compress(chunk)) for chunk in chunks)
                for compressor in compressors
            ]
            best_index = min(range(len(languages)), key=sizes.__getitem__)
            best_size = sizes.pop(best_index)
            margin = max(0.0, 1 - best_size / min(sizes))
            return languages[best_index], margin, margin < min_margin

        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
        }
        for texts in batches:
            yield pa.array(
                [classify_document(value.as_py()) for value in texts], pa.struct(fields)
            )

    # Mark the UDF nondeterministic, or Spark would evaluate it for a filter and again for the projection.
    return classify.asNondeterministic()(text)


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return ``doc_id`` and the ``predict_language`` fields for each row, without a shuffle.

    Each row is classified by its text alone, even for null or duplicate ids. Very long texts are
    compressed in full, in linear time and a few times their size in memory. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    prediction = predict_language(F.col("text"), dictionaries, min_margin)
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the documents and predict the language of all of them.

    ``held_out`` marks the 20% excluded from training, which can be used to measure accuracy. It is
    null for rows with a null ``doc_id``, which are also excluded from training.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    dictionaries = train_dictionaries(documents.where(~is_held_out))
    return identify_languages(documents, dictionaries).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
