"""Log text mining: system classification, log template extraction and session anomaly detection."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.json_text import parse_json_strict
from runledger.functions.text import (
    PARENT_DIR_PATTERN,
    LINE_PATTERN,
    PLACEHOLDER,
    UNICODE_FLAGS,
    WHITE_SPACE,
    wording,
)
from runledger.operators.ordered import with_running_values
from runledger.plans.audit import PART_LINES, parse_record
from runledger.plans.scan import parse_csv_records
from runledger.sources.storage import new_work_folder
from runledger.sources.tables import Dataset, read_table

# Word and punctuation tokens are hashed into this many buckets, which bounds a session's row size.
NUM_TERM_FEATURES = 1 << 15
TERM_TOKEN = r"\p{L}++|[\p{Punct}\x1B]++"

# TEMPLATE_TOKEN matches word and non-word tokens; CSV_HEADER matches a header on the first line.
TEMPLATE_TOKEN = r"\p{L}++(?:-\p{L}++)*+|\P{L}++"
CSV_HEADER = r'\A\x{FEFF}?"?\p{L}\w*+"?(?:,"?\p{L}\w*+"?)++[\r\n]'
METACHARACTER = r"[.^$*+?{}\[\]\\|()]"

# Sentinel line kinds that mark the start and end of a session.
START_KIND, END_KIND = 0, 1


def learn_system_type(
    spark: SparkSession, data_dir: Dataset, model_path: str | None = None
) -> DataFrame:
    """Predict the system type of unlabelled sessions from their text using naive Bayes.

    Sessions whose id starts with 0 to 3 form a holdout set and are also scored to measure accuracy.
    """
    lines = read_table(spark, data_dir, "logscan_results")
    work_dir = new_work_folder(spark, "system-classifier")
    model_path = model_path or f"{work_dir}/model"

    tokens = F.regexp_extract_all("matching_line", F.lit(TERM_TOKEN), 0)
    terms = (
        lines.select("id", F.explode(tokens).alias("token"))
        .select("id", F.pmod(F.hash("token"), F.lit(NUM_TERM_FEATURES)).alias("term"))
        .distinct()
        .groupBy("id")
        .agg(F.collect_list("term").alias("terms"))
    )
    first_system = F.min_by("system_type", F.struct("line_number", "scan_timestamp"))
    sessions = (
        lines.groupBy("id")
        .agg(F.upper(first_system).alias("actual_system"))
        .join(terms, "id", "left")
        .withColumn("terms", F.coalesce("terms", F.array()))
        .checkpoint()
    )

    should_score = F.col("actual_system").isNull() | F.col("id").rlike("^[0-3]")
    training = sessions.where(~should_score)
    scored = sessions.where(should_score)
    if training.isEmpty():
        scored = scored.withColumn("predicted_system", F.lit(None).cast("string"))
    else:
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=NUM_TERM_FEATURES,
                binary=True,
            ),
            StringIndexer(inputCol="actual_system", outputCol="label"),
            NaiveBayes(smoothing=0.01),
        ]
        Pipeline(stages=stages).fit(training).save(model_path)

        # Omit the indexer from the scoring pipeline so it never reads a session's actual label.
        hashing_tf, indexer, classifier = PipelineModel.load(model_path).stages
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_system", labels=indexer.labels
        )
        scored = PipelineModel([hashing_tf, classifier, label_decoder]).transform(
            scored
        )
    return scored.select(
        F.col("id").alias("logscan_id"), "actual_system", "predicted_system"
    )


def mine_log_templates(
    spark: SparkSession, data_dir: str, min_slot_values: int = 6
) -> DataFrame:
    """Extract log templates per folder, with counts, an example and suggested scan settings.

    Recognisable variables, such as numbers and host names, are masked in each line. A plain word
    becomes a variable slot if at least ``min_slot_values`` distinct words occur at its position in
    otherwise identical lines. ``keyword`` is the template's longest literal segment, and
    ``field_regex`` captures the last slot that follows a label, in the format used by field rules.
    """
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    work_dir = new_work_folder(spark, "templates")
    line, template = F.col("line"), F.col("template")

    # Explode CSV and JSON records into one "name": "value" line per field. Fields vary
    # independently, so mining whole records would produce a template for every combination.
    is_csv = F.col("file_text").rlike(UNICODE_FLAGS + CSV_HEADER)
    csv_fields = (
        parse_csv_records(files.where(is_csv))
        .where(F.col("line_number") > 0)
        .select(
            "file_path",
            F.inline(F.arrays_zip("header", "cells")).alias("name", "value"),
        )
    )
    json_entries = F.when(
        line.startswith("{"),
        F.map_entries(parse_json_strict(line, "map<string, variant>")),
    )
    value = F.when(F.col("name").isNull(), line).otherwise(
        F.col("value").cast("string")
    )
    non_csv_fields = (
        files.where(~is_csv)
        .withColumn(
            "line", F.explode(F.regexp_extract_all("file_text", F.lit(LINE_PATTERN), 1))
        )
        .select("file_path", line, F.inline_outer(json_entries).alias("name", "value"))
        .select("file_path", "name", value.alias("value"))
    )
    field_line = F.concat(F.lit('"'), "name", F.lit('": "'), "value", F.lit('"'))
    file_counts = (
        csv_fields.unionByName(non_csv_fields)
        .withColumn("line", F.coalesce(field_line, "value"))
        .groupBy("file_path", wording(line).alias("wording"))
        .agg(F.count("*").alias("lines"), F.min(line).alias("example"))
    )
    file_counts.write.parquet(f"{work_dir}/wordings")
    file_counts = spark.read.schema(file_counts.schema).parquet(f"{work_dir}/wordings")
    file_counts = file_counts.where(F.col("wording") != "")

    inferred_templates = _infer_word_slots(
        file_counts.select("wording").distinct(), min_slot_values
    )
    folder = F.when(
        F.col("file_path").contains("/"),
        F.regexp_extract("file_path", PARENT_DIR_PATTERN, 1),
    )
    templates = (
        file_counts.join(inferred_templates, "wording", "left")
        .groupBy(
            folder.alias("folder"), F.coalesce(template, "wording").alias("template")
        )
        .agg(
            F.sum("lines").alias("lines"),
            F.count_distinct("file_path").alias("files"),
            F.min("example").alias("example"),
        )
    )

    # Keywords cannot contain commas, so split on commas as well as slots.
    segments = F.transform(
        F.split(template, r"<\*>|,"), lambda text: F.btrim(text, F.lit(WHITE_SPACE))
    )
    keyword_candidates = F.filter(segments, lambda text: text.rlike(r"\p{L}{3}"))
    by_length = F.transform(
        keyword_candidates, lambda text: F.struct(F.length(text), text.alias("text"))
    )
    labels = F.regexp_extract_all(template, F.lit(r"(?s)(.*?)<\*>|.+"), 1)
    last_label = F.try_element_at(
        F.filter(labels, lambda text: text.rlike(r"\p{L}")), F.lit(-1)
    )
    escaped_label = F.regexp_replace(F.ltrim(last_label), METACHARACTER, r"\\$0")
    return templates.withColumns(
        {
            "slots": F.regexp_count(template, F.lit(r"<\*>")),
            "keyword": F.regexp_replace(
                F.array_max(by_length)["text"], METACHARACTER, r"\\$0"
            ),
            "field_regex": F.concat(escaped_label, F.lit(r"([\w.:@/\\+-]*\w)")),
        }
    )


def _infer_word_slots(masked_lines: DataFrame, min_slot_values: int) -> DataFrame:
    """Return the ``template`` for each ``wording`` that has a plain word inferred to be a slot."""
    # The line hash is the XOR of its token hashes. XORing it with one token's hash removes that
    # token, leaving a hash of the surrounding context.
    token_hashes = F.transform(
        "tokens", lambda token, position: F.xxhash64(position, token)
    )
    line_hash = F.aggregate(
        token_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    word_count = F.size(F.filter("tokens", lambda token: token.rlike(r"^\p{L}")))
    tokenised = (
        masked_lines.withColumn(
            "tokens", F.regexp_extract_all("wording", F.lit(TEMPLATE_TOKEN), 0)
        )
        .withColumns({"whole": line_hash, "word_count": word_count})
        .checkpoint()
    )

    # Skip single-word lines, which have no context words to compare.
    word_positions = (
        tokenised.where(F.col("word_count") > 1)
        .select("whole", F.posexplode("tokens").alias("place", "token"))
        .where(F.col("token").rlike(r"^\p{L}"))
        .withColumn("context", F.col("whole").bitwiseXOR(F.xxhash64("place", "token")))
    )
    slot_contexts = (
        word_positions.groupBy("context")
        .count()
        .where(F.col("count") >= min_slot_values)
    )
    slots = (
        word_positions.join(slot_contexts.checkpoint(), "context", "left_semi")
        .groupBy("whole")
        .agg(F.collect_list("place").alias("slots"))
    )

    def mask_slot(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("slots", position), PLACEHOLDER).otherwise(token)

    template = F.array_join(F.transform("tokens", mask_slot), "")
    return tokenised.join(slots, "whole").select("wording", template.alias("template"))


def unusual_sessions(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Rank non-empty sessions within each system by anomaly score, highest first.

    This detects failures that have no explicit marker. Each session is reduced to its distinct
    transitions between consecutive line kinds, including its start and end. A kind or transition
    has high surprisal when few of the system's sessions contain it. Counting sessions rather than
    lines prevents one very long session from skewing the baseline.

    ``mix_surprise`` is the surprisal of the session's rarest line kind, found at ``rarest_line``.
    ``order_surprise`` is the mean surprisal of its transitions, and ``ending_surprise`` is that of
    its final transition. Surprisal is the negative log of a fraction of sessions, and ``score`` is
    the sum of the three metrics.
    """
    lines = read_table(spark, data_dir, "logscan_results")
    work_dir = new_work_folder(spark, "unusual-sessions")
    text = F.col("text")
    record = F.col("record")
    is_end = F.col("kind") == END_KIND

    # A line's kind is a hash of its unmasked words. Structured records use only level and message.
    record_text = F.concat_ws(" ", record["level"], record["message"])
    unmasked_words = F.regexp_extract_all(
        wording(F.when(record.isNull(), text).otherwise(record_text)),
        F.lit(r"\p{L}+"),
        0,
    )
    line_kinds = (
        lines.withColumn("text", F.btrim("matching_line", F.lit(WHITE_SPACE)))
        .where(text != "")
        .withColumn("record", parse_record(text))
        .withColumn("kind", F.xxhash64(unmasked_words))
        .groupBy("id", "line_number")
        .agg(
            F.min_by("kind", "scan_timestamp").alias("kind"),
            F.upper(F.min_by("system_type", "scan_timestamp")).alias("system"),
        )
    )
    line_kinds.write.parquet(f"{work_dir}/kinds")
    line_kinds = spark.read.schema(line_kinds.schema).parquet(f"{work_dir}/kinds")

    with_previous_kind = with_running_values(
        line_kinds.drop("system"),
        ["id"],
        ["line_number"],
        latest={"previous": F.col("kind")},
        inclusive=False,
        slices=F.floor(F.col("line_number") / PART_LINES),
    )
    end_transitions = (
        line_kinds.groupBy("id")
        .agg(
            F.coalesce(F.min_by("system", "line_number"), F.lit("")).alias("system"),
            F.max_by("kind", "line_number").alias("previous"),
            F.lit(END_KIND).alias("kind"),
            F.max("line_number").alias("line_number"),
        )
        .checkpoint()
    )
    part = F.floor(F.col("line_number") / PART_LINES)
    session_parts = line_kinds.select("id", part.alias("part")).distinct()
    transitions = (
        with_previous_kind.groupBy(
            "id", F.coalesce("previous", F.lit(START_KIND)).alias("previous"), "kind"
        )
        .agg(F.min("line_number").alias("line_number"))
        .withColumn("part", part)
        .join(
            session_parts.join(end_transitions.select("id", "system"), "id"),
            ["id", "part"],
        )
        .drop("part")
        .unionByName(end_transitions)
    )
    transitions.write.parquet(f"{work_dir}/steps")
    transitions = spark.read.schema(transitions.schema).parquet(f"{work_dir}/steps")

    transition_key = ["system", "previous", "kind"]
    system_counts = transitions.groupBy("system").agg(
        F.count_if(is_end).alias("sessions")
    )
    kind_counts = transitions.groupBy("system", "kind").agg(
        F.count_distinct("id").alias("with_kind")
    )
    surprisals = (
        transitions.groupBy(*transition_key)
        .agg(F.count("*").alias("with_step"))
        .join(kind_counts.join(system_counts, "system"), ["system", "kind"])
        .select(
            *transition_key,
            F.log(F.col("sessions") / F.col("with_kind")).alias("mix"),
            F.log(F.col("with_kind") / F.col("with_step")).alias("order"),
        )
    )
    # Common transitions occur in nearly every session, which skews the join. Materialise the
    # surprisals so Spark knows their size: it broadcasts them if they are small enough, and
    # otherwise splits the skewed partitions.
    surprisals.write.parquet(f"{work_dir}/surprises")
    surprisals = spark.read.schema(surprisals.schema).parquet(f"{work_dir}/surprises")

    metric_columns = ["mix_surprise", "order_surprise", "ending_surprise"]
    session_scores = (
        transitions.join(surprisals, transition_key)
        .groupBy("system", "id")
        .agg(
            F.round(F.max("mix"), 6).alias("mix_surprise"),
            F.round(F.avg("order"), 6).alias("order_surprise"),
            F.round(F.max(F.when(is_end, F.col("order"))), 6).alias("ending_surprise"),
            F.max_by("line_number", F.struct("mix", -F.col("line_number"))).alias(
                "rarest_line"
            ),
        )
        .withColumn("score", F.round(sum(F.col(name) for name in metric_columns), 6))
        .withColumn("descending", -F.col("score"))
    )
    ranked = with_running_values(
        session_scores, ["system"], ["descending", "id"], sums={"rank": F.lit(1)}
    )
    return ranked.select(
        F.col("id").alias("logscan_id"),
        F.nullif("system", F.lit("")).alias("system_type"),
        "rank",
        "score",
        *metric_columns,
        "rarest_line",
    )
