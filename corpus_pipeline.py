"""Corpus pipeline: filter by language, deduplicate, decontaminate, mask PII and tokenize.

Each stage reads the previous stage's output. Results are written as Parquet to the shared
checkpoint directory, so executor loss never recomputes an earlier stage. All stages but the last
preserve the input columns, whatever their names, and empty input gives empty output. Long texts
are never truncated; a task needs about 25 times the size of its longest text in memory.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm.corpus import document_key, shuffles_released
from runledger.llm.decontamination import find_contamination
from runledger.llm.language import predict_language, train_dictionaries
from runledger.llm.near_duplicates import group_near_duplicates
from runledger.llm.pii import replace_personal_data
from runledger.llm.tokens import default_tokenizer_path, encode_documents
from runledger.sources.storage import new_work_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language dictionaries on the labelled documents and drop rejected predictions.

    Texts that are null, empty or have no letters are dropped, as are all rows if no document is
    labelled. Retained documents without a label get the predicted one. Duplicate rows get the same
    result.
    """
    prediction = predict_language(F.col("text"), train_dictionaries(docs))
    predicted_df = docs.select(F.struct("*").alias("row"), prediction.alias("found"))
    labelled_row = F.col("row").withField(
        "lang", F.coalesce("row.lang", "found.lang_pred")
    )
    return (
        predicted_df.where(~F.col("found.rejected"))
        .select(labelled_row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate group (5-word shingles, threshold 0.8).

    Rows with the same id and text are deduplicated. Null and blank texts are never near-duplicates.
    """
    retained_keys_df = group_near_duplicates(docs).where(F.col("kept")).select("key")
    keyed_df = docs.select(document_key(docs).alias("key"), F.struct("*").alias("row"))
    return (
        keyed_df.join(retained_keys_df, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one.

    Null and empty texts are kept. Rows with null or duplicate ids are checked by their own text.
    """
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    contaminated_df = (
        find_contamination(docs, benchmark_df)
        .where(F.col("contaminated"))
        .select("key")
    )
    return docs.join(
        contaminated_df, document_key(docs) == contaminated_df["key"], "left_anti"
    )


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified texts.

    No rows are dropped. Texts without PII, including null and empty ones, are unchanged.
    """
    masked_df = replace_personal_data(docs.select(F.struct("*").alias("row"), "text"))
    n_chars = F.when(F.size("replaced") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return masked_df.select(updated_row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and BPE ``ids`` per row. Null or empty text has no tokens."""
    encoded_df = encode_documents(docs, default_tokenizer_path())
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", pseudonymise),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir``, using its ``benchmark.parquet``."""
    work_dir = new_work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with shuffles_released(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token ids."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    options = parser.parse_args()
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    builder = SparkSession.builder.appName("corpus-pipeline").config(map=settings)
    run_pipeline(builder.getOrCreate(), options.data).write.parquet(options.output)
