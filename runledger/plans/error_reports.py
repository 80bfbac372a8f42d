"""Error reports: frequent, new and similar errors, and the warnings that precede failures.

A *signature* is a lowercased error message with its leading timestamp removed and digits masked.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.json_text import parse_string_array
from runledger.functions.text import TIME_MILLIS_PATTERN, UNICODE_FLAGS, wording
from runledger.operators.graph import connected_components
from runledger.operators.ordered import with_running_values
from runledger.schemas import FAILED_CODE, NOT_AVAILABLE
from runledger.sources.settings import TIMESTAMP_FORMAT
from runledger.sources.storage import new_work_folder
from runledger.sources.tables import Dataset, read_table

# Number of salt buckets for skewed keys, such as a word that appears in most signatures.
SALT_BUCKETS = 256

# Log levels and common function words, which say nothing about an error's cause.
STOP_WORDS = (
    "error fatal a an the is was be and at by for from in of on to with".split()
)

# Maximum probability that MinHash banding misses a pair right at the similarity threshold.
MAX_MISS_RATE = 1e-5


def extract_run_signatures(audit: DataFrame) -> DataFrame:
    """Return one row per run and distinct, non-empty error ``signature``."""
    normalized = F.transform(
        parse_string_array(F.col("error_message")),
        lambda message: F.regexp_replace(
            F.lower(message), rf"^{TIME_MILLIS_PATTERN}\]? *", ""
        ),
    )
    masked = F.transform(
        normalized, lambda message: F.regexp_replace(message, "[0-9]+", "#")
    )
    return audit.where(F.col("error_message") != NOT_AVAILABLE).withColumn(
        "signature", F.explode(F.array_except(masked, F.lit([""])))
    )


def build_signature_history(audit: DataFrame) -> DataFrame:
    """Return each signature's first occurrence (time and run ID) and its run counts."""
    event_ts = F.coalesce("session_start_ts", "lastupdated")
    return (
        extract_run_signatures(audit)
        .groupBy("signature")
        .agg(
            F.min(event_ts).alias("first_seen"),
            F.min_by("logscan_id", F.struct(event_ts, "logscan_id")).alias("first_id"),
            F.count("*").alias("runs"),
            F.count_if(F.col("run_status_code") == FAILED_CODE).alias("failed_runs"),
        )
    )


def top_error_signatures(
    spark: SparkSession, data_dir: Dataset, places: int = 20
) -> DataFrame:
    """Return the top ``places`` signatures for each system, ranked by run count."""
    audit = read_table(spark, data_dir, "audit_records")

    # Spark pushes the rank limit below the shuffle, so each task sends only its local top N.
    rank_window = Window.partitionBy("system_type").orderBy(F.desc("runs"), "signature")
    return (
        extract_run_signatures(audit)
        .groupBy(F.upper("system_type").alias("system_type"), "signature")
        .agg(F.count("*").alias("runs"), F.count_distinct("task_name").alias("tasks"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select("system_type", "place", "signature", "runs", "tasks")
    )


def new_error_signatures(
    spark: SparkSession, data_dir: Dataset, moment: str = "2024-10-07 00:00:00"
) -> DataFrame:
    """Return the history of signatures first seen at or after ``moment``."""
    cutoff_ts = F.to_timestamp_ntz(
        F.lit(str(datetime.strptime(moment, TIMESTAMP_FORMAT)))
    )
    audit = read_table(spark, data_dir, "audit_records")
    return build_signature_history(audit).where(F.col("first_seen") >= cutoff_ts)


def warnings_before_failures(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """For each warning in a successful run, compute how often the task's next run failed.

    ``usual_rate`` is the baseline failure rate after any successful run. A ``failure_rate`` well
    above it marks a warning worth acting on. Warnings are lowercased and their digits masked.
    Records with the same task and start time describe the same run and are deduplicated, keeping
    the latest.
    """
    audit = read_table(spark, data_dir, "audit_records")
    order_cols = ["session_start_ts"]

    outcome = F.struct(
        "warnings", (F.col("run_status_code") == FAILED_CODE).alias("failed")
    )
    runs = (
        audit.dropna(subset=["task_name", *order_cols])
        .groupBy("task_name", *order_cols)
        .agg(F.max_by(outcome, F.struct("lastupdated", "logscan_id")).alias("latest"))
        .select("task_name", *order_cols, "latest.*")
    )
    runs_with_previous = with_running_values(
        runs,
        ["task_name"],
        order_cols,
        latest={"previous": F.struct("failed", "warnings")},
        inclusive=False,
    )
    after_success = runs_with_previous.where(~F.col("previous.failed"))
    baseline_rate = after_success.agg(F.avg(F.col("failed").cast("int"))).scalar()

    masked = F.transform(
        parse_string_array(F.col("previous.warnings")),
        lambda warning: F.regexp_replace(F.lower(warning), "[0-9]+", "#"),
    )
    return (
        after_success.withColumn(
            "warning", F.explode(F.array_except(masked, F.lit([""])))
        )
        .groupBy("warning")
        .agg(F.count("*").alias("runs"), F.count_if("failed").alias("next_failed"))
        .withColumn("failure_rate", F.col("next_failed") / F.col("runs"))
        .withColumn("usual_rate", baseline_rate)
    )


def match_known_errors(
    spark: SparkSession,
    data_dir: Dataset,
    moment: str = "2024-10-07 00:00:00",
    percent: int = 70,
) -> DataFrame:
    """Match each signature first seen at or after ``moment`` to a similar, older signature.

    A match suggests that a known fix may apply. It requires a word-level Jaccard similarity of at
    least ``percent`` percent, computed exactly for candidate pairs that pass two filters. The first
    is a prefix filter: with words sorted by ascending frequency, similar signatures must share a
    word in their prefixes (Chaudhuri et al., 2006; Xiao et al., 2008). This alone yields too many
    candidates when no word is rare, so pairs must also share a MinHash LSH band, which also spreads
    a common word across many join keys.
    """
    cutoff_ts = F.to_timestamp_ntz(
        F.lit(str(datetime.strptime(moment, TIMESTAMP_FORMAT)))
    )
    audit = read_table(spark, data_dir, "audit_records")
    work_dir = new_work_folder(spark, "error-matches")

    # Use a digest as the ID: repeating the signature text on every word row is quadratic in size.
    words = F.array_distinct(
        F.regexp_extract_all("signature", F.lit(UNICODE_FLAGS + r"\S+"), 0)
    )
    signatures = build_signature_history(audit).select(
        F.unhex(F.sha2("signature", 256)).alias("id"),
        "signature",
        words.alias("words"),
        (F.col("first_seen") >= cutoff_ts).alias("is_new"),
    )
    signatures.write.parquet(f"{work_dir}/signatures")
    signatures = spark.read.schema(signatures.schema).parquet(f"{work_dir}/signatures")

    occurrences = signatures.select(
        "id", "is_new", F.explode("words").alias("word")
    ).withColumn("salt", F.pmod(F.hash("id"), F.lit(SALT_BUCKETS)))
    frequencies = (
        occurrences.groupBy("word", "salt")
        .count()
        .withColumn("count", F.sum("count").over(Window.partitionBy("word")))
    )
    words_by_frequency = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    band_size = 3 if percent >= 50 else 1
    band_miss_rate = max(1 - (percent / 100) ** band_size, MAX_MISS_RATE)
    bands = F.transform(
        F.lit([*range(math.ceil(math.log(MAX_MISS_RATE, band_miss_rate)))]),
        lambda band: F.xxhash64(
            *(_min_hash("words", band * band_size + i) for i in range(band_size))
        ),
    )
    prefixes = (
        occurrences.join(frequencies, ["word", "salt"])
        .groupBy("id", "is_new")
        .agg(words_by_frequency.alias("words"), F.count("*").alias("size"))
        .withColumn("bands", bands)
        .select(
            "id",
            "is_new",
            "size",
            "bands",
            F.posexplode("words").alias("place", "word"),
        )
        .withColumn("words_left", F.col("size") - F.col("place"))
        .where(F.col("words_left") * 100 >= F.col("size") * percent)
        .withColumn("band", F.explode("bands"))
        .select(
            "id",
            "is_new",
            "size",
            "words_left",
            F.xxhash64("word", "band").alias("key"),
        )
    )
    prefixes.write.parquet(f"{work_dir}/fronts")
    prefixes = spark.read.schema(prefixes.schema).parquet(f"{work_dir}/fronts")

    probes = prefixes.where(F.col("is_new"))
    index = prefixes.where(~F.col("is_new")).select(
        "key", F.struct("id", "size", "words_left").alias("offer")
    )
    # Try one known signature per join key first, which cheaply matches large groups of
    # near-duplicates. Only new signatures that remain unmatched are joined to the full index.
    one_per_key = index.groupBy("key").agg(F.min("offer").alias("offer"))
    first_pass = _find_best_matches(
        signatures, probes, one_per_key, percent
    ).checkpoint()
    second_pass = _find_best_matches(
        signatures, probes.join(first_pass, "id", "left_anti"), index, percent
    )
    return first_pass.unionByName(second_pass).drop("id")


def _min_hash(words: str, seed: Column) -> Column:
    return F.array_min(F.transform(words, lambda word: F.xxhash64(seed, word)))


def _find_best_matches(
    signatures: DataFrame, probes: DataFrame, index: DataFrame, percent: int
) -> DataFrame:
    """Return each probe signature's best match among the indexed ones that share a join key."""
    # Positional filter: from the first shared word, the overlap cannot exceed the shorter suffix.
    max_overlap = F.least("words_left", "offer.words_left")
    candidates = (
        probes.join(index, "key")
        .where(
            max_overlap * 100
            >= (F.col("size") + F.col("offer.size") - max_overlap) * percent
        )
        .select("id", F.col("offer.id").alias("known_id"))
        .distinct()
    )
    new_signatures = signatures.select("id", "signature", "words")
    known_signatures = new_signatures.toDF("known_id", "known_signature", "known_words")
    overlap = F.size(F.array_intersect("words", "known_words")).cast("long")
    union_size = F.size("words") + F.size("known_words") - overlap
    match = F.struct((overlap / union_size).alias("similarity"), "known_signature")
    return (
        candidates.join(new_signatures, "id")
        .join(known_signatures, "known_id")
        .where(overlap * 100 >= union_size * percent)
        .groupBy("id", "signature")
        .agg(F.max(match).alias("best"))
        .select("id", "signature", "best.known_signature", "best.similarity")
    )


def cluster_error_messages(
    spark: SparkSession, data_dir: Dataset, max_skipped: int = 2, min_kept: int = 3
) -> DataFrame:
    """Cluster signatures by likely cause, regardless of the tool, table or host they mention.

    Returns one row per signature with its cluster (``family``), named after the cluster's most
    frequent ``wording``. There are no pairwise comparisons: each word set gets a blocking key for
    itself and each deletion variant, sets that share a key are linked, and each connected component
    forms a cluster.

    A variant drops up to ``max_skipped`` consecutive words, provided at least ``min_kept`` remain.
    Raising ``max_skipped`` or lowering ``min_kept`` gives fewer, broader clusters.
    """
    audit = read_table(spark, data_dir, "audit_records")
    work_dir = new_work_folder(spark, "error-families")

    # A set's hash is the XOR of its word hashes, so XORing a word's hash again removes that word.
    tokens = F.regexp_extract_all("wording", F.lit(r"\p{L}+"), 0)
    words = F.array_except(tokens, F.lit(STOP_WORDS))
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    word_set_hash = F.aggregate(
        "hashes", F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    signatures = (
        build_signature_history(audit)
        .withColumn("wording", wording(F.translate("signature", "#", "0")))
        .withColumn("hashes", hashes)
        .withColumn("word_set", word_set_hash)
    )
    signatures.write.parquet(f"{work_dir}/signatures")
    signatures = spark.read.schema(signatures.schema).parquet(f"{work_dir}/signatures")

    variant_hashes = F.transform(
        "hashes",
        lambda _, i: F.aggregate(
            F.slice("hashes", i + 1, F.col("skipped")),
            F.col("word_set"),
            lambda acc, x: acc.bitwiseXOR(x),
        ),
    )
    blocking_keys = F.when(F.col("skipped") == 0, F.array("word_set")).when(
        F.size("hashes") - F.col("skipped") >= min_kept, variant_hashes
    )
    keyed_sets = (
        signatures.select("word_set", "hashes")
        .distinct()
        .withColumn("skipped", F.explode(F.sequence(F.lit(0), F.lit(max_skipped))))
        .select(
            F.col("word_set").alias("source"), F.explode(blocking_keys).alias("key")
        )
        .withColumn("salt", F.pmod(F.col("source"), F.lit(SALT_BUCKETS)))
    )
    min_set_per_key = (
        keyed_sets.groupBy("key", "salt")
        .agg(F.min("source").alias("target"))
        .withColumn("target", F.min("target").over(Window.partitionBy("key")))
    )
    edges = (
        keyed_sets.join(min_set_per_key, ["key", "salt"])
        .select("source", "target")
        .distinct()
    )
    edges.write.parquet(f"{work_dir}/links")
    labels = connected_components(
        spark.read.schema(edges.schema).parquet(f"{work_dir}/links")
    )

    members = signatures.drop("hashes").join(
        labels.toDF("word_set", "label"), "word_set"
    )
    clusters = (
        members.groupBy("label", "wording")
        .agg(F.count("*").alias("signatures"), F.sum("runs").alias("occurrences"))
        .groupBy("label")
        .agg(
            F.min_by("wording", F.struct(-F.col("occurrences"), "wording")).alias(
                "family"
            ),
            F.sum("signatures").alias("family_signatures"),
            F.sum("occurrences").alias("family_occurrences"),
        )
    )
    # Materialize before the join so Spark can split the skewed partition of a very large cluster.
    clusters.write.parquet(f"{work_dir}/families")
    clusters = spark.read.schema(clusters.schema).parquet(f"{work_dir}/families")
    return members.join(clusters, "label").select(
        "signature",
        "family",
        "runs",
        "first_seen",
        "family_signatures",
        "family_occurrences",
    )
