"""Diagnostic reports on scan inputs, silently dropped data and keyword coverage.

The audit only sees what the scanner stored. These jobs read the raw logs to report on the rest:
late files skipped by a watermark, malformed records, unused or missing keywords, line timestamps
and stack traces.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.text import (
    DATE_PATTERN,
    MIN_YEAR,
    LINE_PATTERN,
    TIME_MILLIS_PATTERN,
    UNICODE_FLAGS,
    WHITE_SPACE,
    any_of,
)
from runledger.plans.audit import RECORD_FIELDS, extract_flat_fields
from runledger.plans.scan import (
    FILE_KEY,
    SEPARATOR,
    parse_csv_records,
    split_flat_lines,
    matches_keyword,
    join_logs_to_systems,
)
from runledger.sources.settings import load_systems
from runledger.sources.storage import new_work_folder

# Supported timestamp formats, in order of precedence. Each pattern captures the first occurrence
# of its format; an ISO timestamp with a T separator is only accepted with a Z suffix.
TIMESTAMP_PATTERNS = (
    ("iso", f"({DATE_PATTERN} {TIME_MILLIS_PATTERN})"),
    ("day_month", f"([0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}} {TIME_MILLIS_PATTERN})"),
    (
        "iso_z",
        f"(?={DATE_PATTERN}T{TIME_MILLIS_PATTERN})(?:({DATE_PATTERN}T{TIME_MILLIS_PATTERN})Z)?",
    ),
    ("day_month", f"([0-9]{{2}}-[a-z]{{3}}-[0-9]{{4}} {TIME_MILLIS_PATTERN})"),
)
MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

# Prefixes that identify the frame and cause lines of a stack trace.
STACK_FRAME_PREFIX = r"\A[ \t]+at "
CAUSE_PREFIX = "Caused by: "


# Scan planning


def select_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan plan: each file's systems and read format, or the reason it is skipped."""
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    systems = load_systems(config, f"{data_dir}/run_watermarks.parquet")

    verdict = (
        F.when(F.col("system_type").isNull(), "unconfigured")
        .when(~F.col("is_log"), "wrong_extension")
        .when(F.col("modified_at") <= F.col("since_ts"), "not_modified")
        .when(F.col("file_text").isNull(), "unreadable")
        .when(F.col("is_csv"), "csv")
        .otherwise("flat")
    )
    return join_logs_to_systems(files, systems, keep_unread=True).select(
        "file_path", "system_type", "since_ts", verdict.alias("verdict")
    )


def advance_scan_watermarks(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Advance each system's watermark to its latest new file and write the resulting state.

    Watermarks of systems with no new files are carried over unchanged.
    """
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    state_path = f"{data_dir}/run_watermarks.parquet"
    history = spark.read.schema(schemas.WATERMARK_HISTORY).parquet(state_path)
    systems = load_systems(config, state_path)

    current_watermarks = history.groupBy("system_type").agg(
        F.max(F.struct("stored_at", "last_run"))["last_run"].alias("last_run")
    )
    new_watermarks = (
        join_logs_to_systems(files, systems)
        .where(F.col("modified_at") > F.col("since_ts"))
        .groupBy("system_type")
        .agg(
            F.substring_index(F.max("modified_at").cast("string"), ".", 1).alias(
                "newest"
            )
        )
    )
    state = current_watermarks.join(new_watermarks, "system_type", "full").select(
        "system_type",
        F.coalesce("newest", "last_run").alias("last_run"),
        F.col("newest").isNotNull().alias("advanced"),
    )

    output_path = output_path or new_work_folder(spark, "watermarks")
    state.write.parquet(output_path)
    return spark.read.schema(state.schema).parquet(output_path)


def missed_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new or changed files that arrived behind the watermark and will never be scanned."""
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    updates = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_file_updates.parquet"
    )
    systems = load_systems(config, f"{data_dir}/run_watermarks.parquet")

    # Watermarks after a scan of the current files; at most one row per system.
    truncated_max_ts = F.substring_index(F.max("modified_at").cast("string"), ".", 1)
    new_watermarks = (
        join_logs_to_systems(files, systems)
        .where(F.col("modified_at") > F.col("since_ts"))
        .groupBy("system_type")
        .agg(truncated_max_ts.cast("timestamp_ntz").alias("moved_to"))
    )
    # Compare content hashes to avoid shuffling the file text.
    late_files = (
        join_logs_to_systems(updates, systems)
        .join(F.broadcast(new_watermarks), "system_type", "left")
        .withColumn("since_ts", F.coalesce("moved_to", "since_ts"))
        .where(F.col("modified_at") <= F.col("since_ts"))
        .select(
            *FILE_KEY,
            "modified_at",
            "since_ts",
            F.sha2("file_text", 256).alias("new_digest"),
        )
    )
    existing_files = files.select(
        "file_path",
        F.sha2("file_text", 256).alias("old_digest"),
        F.lit(True).alias("known"),
    )
    change_kind = F.when(F.col("known"), "changed").otherwise("new")
    return (
        late_files.join(existing_files, "file_path", "left")
        .where(
            F.col("known").isNull()
            | ~F.col("old_digest").eqNullSafe(F.col("new_digest"))
        )
        .select(*FILE_KEY, change_kind.alias("change_kind"), "modified_at", "since_ts")
    )


# Data dropped by a scan


def csv_rejected_records(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Quarantine CSV records that are empty or differ in length from the header, with a reason."""
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    logs = join_logs_to_systems(files, load_systems(config)).where(F.col("is_csv"))

    cell_count = F.size("cells")
    header_count = F.size("header")
    reason = (
        F.when(cell_count == 0, "empty")
        .when(cell_count < header_count, "too_few_cells")
        .when(cell_count > header_count, "too_many_cells")
    )
    rejected = (
        parse_csv_records(logs)
        .where((F.col("line_number") > 0) & reason.isNotNull())
        .select(
            "system_type",
            F.col("file_path").alias("file_name"),
            "line_number",
            reason.alias("reason"),
            cell_count.alias("cell_count"),
            header_count.alias("header_count"),
        )
    )

    output_path = output_path or new_work_folder(spark, "quarantine")
    rejected.write.parquet(output_path)
    return spark.read.schema(rejected.schema).parquet(output_path)


def csv_header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system's distinct CSV headers and the required audit fields they are missing."""
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    logs = join_logs_to_systems(files, load_systems(config)).where(F.col("is_csv"))

    is_header = F.col("line_number") == 0
    matches_header = (F.size("cells") > 0) & (F.size("cells") == F.size("header"))
    missing_fields = [
        F.when(~F.array_contains("header", name), name) for name in RECORD_FIELDS
    ]
    return (
        parse_csv_records(logs)
        .groupBy(
            "system_type",
            F.array_join("header", "|").alias("header_text"),
            F.concat_ws(",", *missing_fields).alias("missing_fields"),
        )
        .agg(
            F.count_if(is_header).alias("file_count"),
            F.count_if(~is_header & matches_header).alias("kept_records"),
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def files_without_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that yield no rows for a system and so never reach the audit, with a reason."""
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    systems = load_systems(config)
    logs = join_logs_to_systems(files, systems)

    flat_matches = (
        split_flat_lines(logs)
        .where(matches_keyword(systems, F.col("line")))
        .select(FILE_KEY)
    )
    csv_matches = (
        parse_csv_records(logs.where(F.col("is_csv")))
        .where(F.col("line_number") > 0)
        .where((F.size("cells") > 0) & (F.size("cells") == F.size("header")))
        .select(FILE_KEY)
    )
    reason = (
        F.when(F.col("file_text").isNull(), "unreadable")
        .when(F.col("file_text") == "", "empty")
        .when(F.col("is_csv"), "no_valid_record")
        .otherwise("no_keyword")
    )
    return (
        logs.select(*FILE_KEY, reason.alias("reason"))
        .join(flat_matches.unionByName(csv_matches).distinct(), FILE_KEY, "left_anti")
        .withColumnRenamed("file_path", "file_name")
    )


# Keywords


def check_keywords(spark: SparkSession, config_path: str) -> DataFrame:
    """Return each system's distinct keywords in a JSON config with position, count and validity."""
    config = spark.read.json(
        config_path, schemas.SCAN_CONFIG_FILE, multiLine=True, mode="FAILFAST"
    )
    keywords = [
        keyword for system in load_systems(config) for keyword in system.keywords
    ]
    invalid_keywords = sorted(
        {keyword.text for keyword in keywords if not keyword.valid}
    )

    return (
        config.select(
            F.col("SYSTEM_TYPE").alias("system_type"),
            F.posexplode(F.split("KEY_WORDS", ",")).alias("place", "piece"),
        )
        .groupBy(
            "system_type",
            F.lower(F.btrim("piece", F.lit(WHITE_SPACE))).alias("keyword"),
        )
        .agg(
            (F.min("place") + 1).alias("first_position"),
            F.count("*").cast("int").alias("times_listed"),
        )
        .withColumn("valid_pattern", ~F.col("keyword").isin(invalid_keywords))
    )


def keyword_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches of each keyword in its system's flat logs.

    A keyword with no ``hit_lines`` is unused, and one with no ``sole_lines`` is redundant: the scan
    would keep the same lines without it. ``pattern_only_lines`` counts lines that matched as a
    regex but not as a substring.
    """
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    systems = load_systems(config)

    line = F.col("line")
    hits_by_system = [
        F.when(
            F.col("system_type") == system.name,
            F.array(
                *(
                    F.when(keyword.hits(line), keyword.text)
                    for keyword in system.keywords
                )
            ),
        )
        for system in systems
    ]
    hits = F.array_compact(F.coalesce(*hits_by_system, F.array().cast("array<string>")))
    counts = (
        split_flat_lines(join_logs_to_systems(files, systems))
        # Use a generator so the filter inferred from the next explode does not repeat the matching.
        .withColumn("hits", F.explode(F.array(hits)))
        .withColumn("keyword", F.explode("hits"))
        .groupBy("system_type", "keyword")
        .agg(
            F.count("*").alias("hit_lines"),
            F.count_distinct("file_path").alias("hit_files"),
            F.count_if(~line.contains(F.col("keyword"))).alias("pattern_only_lines"),
            F.count_if(F.size("hits") == 1).alias("sole_lines"),
        )
    )
    configured_keywords = (
        config.withColumn("piece", F.explode(F.split("key_words", ",")))
        .select(
            "system_type",
            F.lower(F.btrim("piece", F.lit(WHITE_SPACE))).alias("keyword"),
        )
        .distinct()
    )
    return configured_keywords.join(counts, ["system_type", "keyword"], "left").fillna(
        0
    )


def keyword_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unmatched flat log lines per system and audit ``evidence`` type.

    If no keyword matches a failure marker, the failed run is reported as successful, and no other
    check would detect it.
    """
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    systems = load_systems(config)

    line, is_unmatched = F.col("line"), F.col("lost")
    fields = extract_flat_fields(line, line)
    evidence = {
        "failure_marker": fields["failure_marker"],
        "success_marker": fields["success_marker"],
        "error": fields["flat_error"].isNotNull(),
        "warning": fields["flat_warning"].isNotNull(),
        "run_id": fields["flat_run_id"].isNotNull(),
        "task_name": fields["flat_task"].isNotNull(),
        "username": fields["flat_user"].isNotNull(),
        "table_name": fields["flat_source"].isNotNull()
        | fields["flat_target"].isNotNull(),
        "load_summary": any_of(
            fields[name].isNotNull() for name in ("side", "table_name", "numbers")
        ),
    }
    evidence_types = F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in evidence.items()))
    )
    return (
        split_flat_lines(join_logs_to_systems(files, systems))
        .withColumn("evidence", F.explode(evidence_types))
        .withColumn("lost", ~matches_keyword(systems, F.col("line")))
        .groupBy("system_type", "evidence")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(is_unmatched).alias("lost_lines"),
            F.count_distinct(F.when(is_unmatched, F.col("file_path"))).alias(
                "affected_files"
            ),
            F.min(F.when(is_unmatched, F.btrim(line, F.lit(WHITE_SPACE)))).alias(
                "lost_example"
            ),
        )
    )


def detect_system_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each file to the system with the most distinct keyword matches, without a shuffle.

    Ties resolve to the first system name. Files with no matches get a null system.
    """
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    systems = load_systems(config)

    # Systems share many keywords, so deduplicate them. Substring checks run on the joined lines.
    keywords = dict.fromkeys(
        kw for system in systems for kw in system.keywords if kw.text
    )
    keyword_matches = []
    for keyword in keywords:
        is_match = F.col("joined").contains(keyword.text) & F.lit(
            "\n" not in keyword.text
        )
        if keyword.pattern is not None:
            is_match |= F.exists(
                "lines", lambda line: line.rlike(UNICODE_FLAGS + keyword.pattern)
            )
        keyword_matches.append(F.when(is_match, keyword.text))
    scores = [
        F.size(
            F.array_intersect(
                "found", F.lit([keyword.text for keyword in system.keywords])
            )
        )
        for system in systems
    ]

    lines = F.regexp_extract_all(F.lower("file_text"), F.lit(LINE_PATTERN), 1)
    top_score = F.col("score")
    system_names = F.lit([system.name for system in systems]).cast("array<string>")
    top_system = F.get(
        system_names, F.array_position("scores", top_score).cast("int") - 1
    )
    top_system_count = F.size(F.filter("scores", lambda score: score == top_score))
    return (
        files.fillna({"file_text": ""})
        .withColumn("lines", F.filter(lines, lambda line: ~line.startswith(SEPARATOR)))
        .withColumn("joined", F.array_join("lines", "\n"))
        .withColumn("found", F.array(*keyword_matches).cast("array<string>"))
        .withColumn("scores", F.array(*scores).cast("array<int>"))
        .withColumn("score", F.zeroifnull(F.array_max("scores")))
        .select(
            "file_path",
            F.when(top_score > 0, top_system).alias("detected_system"),
            "score",
            ((top_score > 0) & (top_system_count > 1)).alias("tied"),
        )
    )


# Raw text logs, in any folder


def line_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's number and timestamp, falling back to the file's modification time."""
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    path = F.col("file_path")
    line_ts = F.col("line_ts")
    raw_ts = F.col("shown")

    lines = files.where(path.endswith(".log") | path.endswith(".txt")).select(
        "file_path",
        "modified_at",
        F.posexplode(F.regexp_extract_all("file_text", F.lit(LINE_PATTERN), 1)).alias(
            "place", "line"
        ),
        F.lit(None).cast("timestamp_ntz").alias("line_ts"),
        F.lit(None).cast("string").alias("ts_source"),
    )
    month = F.array_position(F.lit(MONTHS), F.lower(raw_ts.substr(4, 3))).cast("string")
    day_month_as_iso = F.concat(
        raw_ts.substr(8, 4),
        F.lit("-"),
        month,
        F.lit("-"),
        raw_ts.substr(1, 2),
        raw_ts.substr(12, 13),
    )
    # Apply each pattern only to lines that have no timestamp yet.
    for source, pattern in TIMESTAMP_PATTERNS:
        lines = lines.withColumns(
            {
                "shown": F.when(line_ts.isNull(), F.regexp_extract("line", pattern, 1)),
                "ts_source": F.when(line_ts.isNull(), source).otherwise(
                    F.col("ts_source")
                ),
            }
        )
        if source == "day_month":
            lines = lines.withColumn("shown", F.when(raw_ts != "", day_month_as_iso))
        parsed_ts = F.when(raw_ts >= MIN_YEAR, raw_ts.try_cast("timestamp_ntz"))
        lines = lines.withColumn("line_ts", F.coalesce(line_ts, parsed_ts))

    return lines.select(
        "file_path",
        (F.col("place").cast("long") + 1).alias("line_number"),
        F.coalesce(line_ts, "modified_at").alias("line_ts"),
        F.when(line_ts.isNull(), "fallback")
        .otherwise(F.col("ts_source"))
        .alias("ts_source"),
    )


def stack_trace_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stack trace, with the line preceding it and its root (last) cause.

    Uses gaps-and-islands grouping: for consecutive frame and cause lines, the line number minus the
    position among trace lines is constant. Grouping by that difference avoids a per-file window.
    """
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    path = F.col("file_path")

    def parse_trace_line(line: Column, index: Column) -> Column:
        line_struct = F.struct(
            (index.cast("long") + 1).alias("number"),
            line.alias("text"),
            F.get("lines", index - 1).alias("previous"),
        )
        return F.when(
            line.rlike(STACK_FRAME_PREFIX) | line.startswith(CAUSE_PREFIX), line_struct
        )

    all_lines = F.regexp_extract_all("file_text", F.lit(LINE_PATTERN), 1)
    trace_lines = F.array_compact(F.transform("lines", parse_trace_line))
    line_no = F.col("line.number")
    text = F.col("line.text")
    is_cause = text.startswith(CAUSE_PREFIX)
    last_cause = F.substr(
        F.max_by(text, F.when(is_cause, line_no)), F.lit(len(CAUSE_PREFIX) + 1)
    )
    return (
        files.where(path.endswith(".log") | path.endswith(".txt"))
        .withColumn("lines", all_lines)
        .select("file_path", F.posexplode(trace_lines).alias("place", "line"))
        .groupBy("file_path", (line_no - F.col("place")).alias("stretch"))
        .agg(
            F.min(line_no).alias("first_line"),
            F.max(line_no).alias("last_line"),
            F.count_if(~is_cause).alias("frames"),
            F.btrim(F.min_by("line.previous", line_no), F.lit(WHITE_SPACE)).alias(
                "headline"
            ),
            F.btrim(last_cause, F.lit(WHITE_SPACE)).alias("root_cause"),
        )
        .where(F.col("frames") > 0)
        .drop("stretch")
    )
