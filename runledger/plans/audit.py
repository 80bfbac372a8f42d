"""Session audit: build one audit record per run from the stored lines of each scanned file.

    stored lines -> parsed lines -> pre-aggregated parsed lines -> audit record

A session's first row determines whether its lines are flat text or JSON records, which cannot be
derived from a single line. To avoid shuffling the raw text, every line is parsed map-side in both
formats, into ``flat_`` and ``record_`` columns, and the format is selected after aggregation. A job
that has identified the sessions mixing both system types parses all other sessions in one format
only. The jobs at the end each select a subset of the record; Spark prunes the unused columns.

One long-running session may hold a large share of all lines. To avoid skew, joins between lines and
session-level data use the session and a line-number bucket (``part``) as the join key, never the
session alone.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger import schemas
from runledger.functions.json_text import (
    escape_non_ascii,
    parse_json_strict,
    quote_json_string,
)
from runledger.functions.text import (
    TIME_PATTERN,
    ANSI_ESCAPE_PATTERN,
    DATE_PATTERN,
    MIN_YEAR,
    UNICODE_FLAGS,
    WHITE_SPACE,
    any_of,
    extract_first_group,
    contains_phrase,
    to_java_pattern,
    trim_whitespace,
)
from runledger.operators.ordered import with_running_values
from runledger.sources.lookups import MAX_LISTED_KEYS
from runledger.sources.settings import MAX_SETTINGS
from runledger.sources.storage import materialize, new_work_folder
from runledger.sources.tables import Dataset, read_table

# Phrases that tools log at the start and end of a run.
START_MARKERS = ("task name", "starting ingestion job")
SUCCESS_MARKERS = ("session run completed successfully", "session completed")
FAILURE_MARKERS = (
    "session run completed with failure",
    "session failed",
    "aborted",
    "terminated",
)

# Patterns that flag a line as an error candidate, and benign patterns that override them. Where
# arbitrary text may separate two words, only the first occurrence of the leading word is tried: it
# covers any later match, and trying each would take quadratic time on a line that repeats the word.
# Each pattern maps to keywords used as a cheap prefilter: every match contains at least one.
ERROR_CANDIDATE_PATTERNS = {
    r"\b(error|fatal|fail(ed|ure)?)\b": ("error", "fatal", "fail"),
    r"\b(exception|traceback|rollback|abort|terminated|nullpointerexception|unhandled"
    r"|segmentation fault)\b": (
        "exception",
        "back",
        "abort",
        "terminated",
        "unhandled",
        "segmentation fault",
    ),
    r"\bexit code\s*+[:=]?\s*+\d+\b": ("exit code",),
    r"(?m:^)(?>.*?\btask ).* failed\b": (" failed",),
    r"(?m:^)(?>.*?\bconnection).*(refused|timed out)\b": ("refused", "timed out"),
}
BENIGN_PATTERNS = {
    r"(?m:^)(?>.*?\bdone\.).*?(pass|warn|error|skip|no-op|total)\s*=": ("done.",),
    r"\b(pass|success|ok)\s*\d*\b": ("pass", "success", "ok"),
    r"\berror\s*=\s*0\b": ("=",),
    r"\bcompleted successfully\b": ("completed successfully",),
}

# Prefixes stripped from an error line: a date, then "level [thread] logger -".
LEADING_DATE = r"^\[?\d{4}-\d{2}-\d{2}\]?\s*"
LOGGER_PREFIX = r"^\s*\w+\s+\[[^\]]+\]\s+\S+(\s+-)?"

# Warning message formats, most specific first.
WARNING_PATTERNS = (
    r"<warning>\s*:\s*(.*)",
    r"\[warning\]:\s*(.*)",
    r"warning\s*[:\-]?\s*(.*)",
)

# Patterns for the run ID, task name and user.
RUN_ID_PATTERN = r"run id\s*:\s*(\d+)"
TASK_PATTERNS = (r"task name\s*[:,]\s*(.*)", r"starting ingestion job\s*[:,]\s*(.*)")
USER_PATTERN = r"(?:user:|started by:)\s*(.*)"

# Patterns for source and target table names, and the marker that starts a generated name suffix.
SIDES = ("source", "target")
TABLE_NAME_PATTERNS = (r"importing {side} definition:\s*([^\s.]+)", r"{side}:\s*(.*)")
GENERATED_SUFFIX = "_OPT_"

# Load summary patterns: the "table: [name]" heading, and the bracketed counts on a statistics line.
# If a line's first heading has no closing bracket then no later one does, so the pattern only tries
# the first heading and any heading whose opening bracket is on a later line.
SUMMARY_TABLE_PATTERN = (
    r"(?:(?m:^)(?>.*?table:[^\S\n]*+\[)|table:[^\S\n]*+\n\s*+\[)([^\]\n]*+)\]"
)
STATISTICS_NUMBER = r"\[([0-9]+)\]"
STATISTICS = ("output", "affected", "applied", "rejected")

# Maps each total column of the audit record to the side and statistic that it sums.
ROW_TOTALS = {
    "source_success_rowcnt": ("source", "output_rows"),
    "source_error_rowcnt": ("source", "rejected_rows"),
    "target_success_rowcnt": ("target", "applied_rows"),
    "target_error_rowcnt": ("target", "rejected_rows"),
}

# Systems that log JSON records, the fields to extract, the log level substrings that indicate an
# error, and the timestamp format: fractional seconds are required, and any time zone is ignored.
RECORD_SYSTEMS = ("CDGC", "EXCEL", "CSV")
RECORD_FIELDS = ("level", "message", "serviceName", "timestamp", "userId")
ERROR_LEVELS = ("ERROR", "EXCEPTION", "FAIL")
RECORD_TIMESTAMP_PATTERN = (
    rf"\A{DATE_PATTERN}T{TIME_PATTERN}\.(?:[0-9]{{3}}|[0-9]{{1,2}}\z)"
)

# Width of each line-number bucket (``part``) within a session.
PART_LINES = 16_384

COPIES_PER_TASK = 4_096


# Line parsing


def _contains_any(lower: Column, *phrases: str) -> Column:
    return any_of(contains_phrase(lower, phrase) for phrase in phrases)


def _matches_any(lower: Column, patterns: Mapping[str, Sequence[str]]) -> Column:
    """Check whether any pattern matches, prefiltering on its keywords before running the regex."""
    return any_of(
        _contains_any(lower, *keywords) & lower.rlike(UNICODE_FLAGS + pattern)
        for pattern, keywords in patterns.items()
    )


def is_error_candidate(lower: Column) -> Column:
    """Check whether a lower-cased line matches an error pattern."""
    return _matches_any(lower, ERROR_CANDIDATE_PATTERNS)


def is_error_line(lower: Column) -> Column:
    """Check whether a lower-cased line matches an error pattern and no benign pattern."""
    return is_error_candidate(lower) & ~_matches_any(lower, BENIGN_PATTERNS)


def extract_flat_fields(text: Column, lower: Column) -> dict[str, Column]:
    """Extract audit fields from a trimmed flat log line; missing fields are null."""
    without_date = F.regexp_replace(text, UNICODE_FLAGS + LEADING_DATE, "")
    error = F.btrim(
        F.regexp_replace(without_date, UNICODE_FLAGS + LOGGER_PREFIX, ""),
        F.lit(WHITE_SPACE),
    )
    without_ansi = F.regexp_replace(text, ANSI_ESCAPE_PATTERN, "")
    warning = F.coalesce(
        *(
            extract_first_group(without_ansi, "(?i)" + pattern)
            for pattern in WARNING_PATTERNS
        )
    )
    tasks = [
        F.nullif(extract_first_group(lower, pattern), F.lit(""))
        for pattern in TASK_PATTERNS
    ]
    has_task_label = _contains_any(lower, *START_MARKERS)
    has_user_label = _contains_any(lower, "user:", "started by:")
    # Counts are taken from the first bracketed numbers by position, regardless of their labels.
    numbers = F.regexp_extract_all(lower, F.lit(STATISTICS_NUMBER), 1)
    has_statistics = contains_phrase(lower, "output rows") & (
        F.size(numbers) >= len(STATISTICS)
    )
    counts = F.slice(numbers, 1, len(STATISTICS)).try_cast("array<bigint>")
    summary_sides = [
        F.when(contains_phrase(lower, f"{side} load summary"), side) for side in SIDES
    ]
    summary_table = extract_first_group(text, "(?i)" + SUMMARY_TABLE_PATTERN)

    fields = {
        "success_marker": _contains_any(lower, *SUCCESS_MARKERS),
        "failure_marker": _contains_any(lower, *FAILURE_MARKERS),
        "flat_error": F.when(is_error_line(lower), error),
        "flat_warning": F.when(contains_phrase(lower, "warning"), warning),
        "flat_run_id": F.when(
            contains_phrase(lower, "run id"), extract_first_group(lower, RUN_ID_PATTERN)
        ),
        "flat_task": F.when(has_task_label, F.coalesce(*tasks)),
        "flat_user": F.when(
            has_user_label,
            F.nullif(extract_first_group(lower, USER_PATTERN), F.lit("")),
        ),
        "side": F.coalesce(*summary_sides),
        "table_name": F.when(contains_phrase(lower, "table:"), summary_table),
        "numbers": F.when(has_statistics, counts),
    }
    # Each side gets one array element per pattern. Base names omit outer dots and generated suffixes.
    for side in SIDES:
        patterns = [pattern.format(side=side) for pattern in TABLE_NAME_PATTERNS]
        names = [
            F.upper(F.btrim(extract_first_group(lower, pattern), F.lit(" .")))
            for pattern in patterns
        ]
        base_names = [
            F.lower(F.substring_index(name, GENERATED_SUFFIX, 1)) for name in names
        ]
        has_table_label = contains_phrase(lower, side) & lower.rlike(
            UNICODE_FLAGS + "|".join(patterns)
        )
        fields[f"flat_{side}"] = F.when(has_table_label, F.array(*base_names))
    return fields


def parse_record(text: Column) -> Column:
    """Parse a trimmed line into a struct of ``RECORD_FIELDS``.

    The result is null unless the line is exactly one complete JSON object. Non-string values are
    returned as their JSON text.
    """
    fields = ", ".join(f"{name}: string" for name in RECORD_FIELDS)
    return F.when(
        text.startswith("{") & text.endswith("}"),
        parse_json_strict(text, f"struct<{fields}>"),
    )


def extract_record_fields(record: Column) -> dict[str, Column]:
    """Extract audit fields from a parsed record. Level FATAL counts as neither error nor warning."""
    level = F.upper(F.coalesce(record["level"], F.lit("")))
    timestamp_text = F.regexp_extract(record["timestamp"], RECORD_TIMESTAMP_PATTERN, 0)
    return {
        "service_name": record["serviceName"],
        # Exports write a missing user as '' or as the string 'null'.
        "user_id": F.when(
            ~F.lower(record["userId"]).isin("", "null"), record["userId"]
        ),
        "message": record["message"],
        "record_ts": F.when(
            timestamp_text >= MIN_YEAR, timestamp_text.try_cast("timestamp_ntz")
        ),
        "is_error": any_of(level.contains(keyword) for keyword in ERROR_LEVELS),
        "is_warning": level.contains("WARN"),
    }


def with_positions(lines: DataFrame) -> DataFrame:
    """Add each row's ``position`` in its session and a ``writes_records`` flag for JSON systems.

    The position packs the line number and scan timestamp into one decimal sort key. A struct would
    also work, but a struct in the aggregation buffer forces a sort-based aggregation.
    """
    since_year_one = F.col("scan_timestamp") - F.to_timestamp_ntz(F.lit("0001-01-01"))
    scaled_line_number = (F.col("line_number").cast("decimal(19)") * 10**12).cast(
        "decimal(31)"
    )
    return lines.withColumns(
        {
            "position": scaled_line_number + since_year_one.cast("decimal(18, 6)"),
            "writes_records": F.upper(F.coalesce("system_type", F.lit(""))).isin(
                *RECORD_SYSTEMS
            ),
        }
    )


def in_mixed_session(lines: DataFrame) -> Column:
    """Return a predicate that is true for lines whose session has both flat and JSON system types.

    Such sessions are rare. If there are more than ``MAX_LISTED_KEYS``, it is true for every line.
    """
    is_mixed = F.bool_or("writes_records") & ~F.bool_and("writes_records")
    sessions = with_positions(lines).groupBy("id").agg(is_mixed.alias("is_mixed"))
    mixed_sessions = (
        sessions.where(F.col("is_mixed")).limit(MAX_LISTED_KEYS + 1).collect()
    )
    if len(mixed_sessions) > MAX_LISTED_KEYS:
        return F.lit(True)
    return F.coalesce(
        F.col("id").isin([session.id for session in mixed_sessions]), F.lit(True)
    )


@cache
def _build_line_expressions() -> tuple[Column, dict[str, Column], dict[str, Column]]:
    """Build the parsed record, flat field and record field expressions; cached as this is slow."""
    text = F.col("text")
    return (
        parse_record(text),
        extract_flat_fields(text, F.col("lower")),
        extract_record_fields(F.col("record")),
    )


def line_readings(
    lines: DataFrame, needs_both_formats: Column | None = None
) -> DataFrame:
    """Parse each stored line into the fields the audit needs, dropping the raw text.

    Pass :func:`in_mixed_session` as ``needs_both_formats`` to parse other lines in one format only.
    """
    text = F.col("text")
    parsed_record, flat_fields, record_fields = _build_line_expressions()
    lower = F.lower(text)
    if needs_both_formats is not None:
        lower = F.when(~F.col("writes_records") | needs_both_formats, lower).otherwise(
            ""
        )
        parsed_record = F.when(
            F.col("writes_records") | needs_both_formats, parsed_record
        )
    load_cols = ["side", "table_name", "numbers"]
    in_load_summary = any_of(F.col(name).isNotNull() for name in load_cols)
    return (
        with_positions(lines)
        .withColumn("text", trim_whitespace(F.coalesce("matching_line", F.lit(""))))
        .withColumn("lower", lower)
        # The JSON parse takes this projection out of whole-stage code generation, which would put
        # all rules into one method too large for the JVM to compile.
        .withColumns({"record": parsed_record, **flat_fields})
        .withColumns(record_fields)
        .select(
            "id",
            "file_name",
            "system_type",
            "writes_records",
            "line_number",
            "position",
            F.lit(1).alias("copies"),
            F.col("scan_timestamp").alias("newest_scan"),
            (text != "").alias("has_content"),
            F.col("line_timestamp").alias("flat_start"),
            F.col("line_timestamp").alias("flat_end"),
            *(name for name in flat_fields if name not in load_cols),
            # Order matters within a load summary, so its lines keep their own position.
            F.when(in_load_summary, F.struct("position", *load_cols)).alias("load"),
            F.least("line_timestamp", "record_ts").alias("record_start"),
            F.greatest("line_timestamp", "record_ts").alias("record_end"),
            F.nullif("service_name", F.lit("")).alias("record_task"),
            F.col("user_id").alias("record_user"),
            F.when(
                F.col("is_error"), F.coalesce("message", F.lit("Unknown error"))
            ).alias("record_error"),
            F.when(F.col("is_warning"), F.coalesce("message", F.lit("warning"))).alias(
                "record_warning"
            ),
        )
    )


# Session aggregation


def preaggregate_parsed_lines(parsed_lines: DataFrame) -> DataFrame:
    """Merge parsed lines with identical extracted values, keeping the same columns.

    A session's ordinary lines collapse into one row. Spark aggregates map-side before the shuffle,
    and the remaining rows of a skewed session are distributed across all tasks.
    """
    min_cols = ["line_number", "position", "flat_start", "record_start"]
    max_cols = ["newest_scan", "flat_end", "record_end"]
    flag_cols = ["has_content", "success_marker", "failure_marker"]
    agg_funcs = (
        {"copies": F.sum}
        | dict.fromkeys(min_cols, F.min)
        | dict.fromkeys(max_cols, F.max)
    )
    agg_funcs |= dict.fromkeys(flag_cols, F.bool_or)
    group_keys = [name for name in parsed_lines.columns if name not in agg_funcs]
    agg_exprs = [
        agg_funcs[name](name).alias(name)
        for name in parsed_lines.columns
        if name in agg_funcs
    ]
    return parsed_lines.groupBy(*group_keys).agg(*agg_exprs)


def stored_readings(parsed_lines: DataFrame) -> DataFrame:
    """Pre-aggregate parsed lines and materialize them, co-locating each session's ``part`` bucket.

    ``audit_records`` groups them by session several times, and can then do most of that map-side.
    If they were partitioned by all grouping columns, they would be shuffled again each time.
    """
    parsed_lines = parsed_lines.withColumn(
        "part", F.floor(F.col("line_number") / PART_LINES)
    )
    return materialize(
        preaggregate_parsed_lines(parsed_lines.repartition("id", "part")).drop("part"),
        "readings",
    )


def session_parts(rows: DataFrame) -> DataFrame:
    """Return one row per session ``id`` and ``part``, with the session's ``structured`` flag."""
    return (
        rows.groupBy("id", F.floor(F.col("line_number") / PART_LINES).alias("part"))
        .agg(
            F.min("position").alias("first_position"),
            F.min_by("writes_records", "position").alias("first_kind"),
        )
        .withColumn(
            "structured",
            F.min_by("first_kind", "first_position").over(Window.partitionBy("id")),
        )
        .select("id", "part", "structured")
    )


def summarize_sessions(parsed_lines: DataFrame) -> DataFrame:
    """Return one row per session with its file, identity, times and status, in one aggregation."""
    first_non_null_exprs = [
        F.min_by(name, F.when(F.col(name).isNotNull(), F.col("position"))).alias(name)
        for name in (
            "flat_run_id",
            "flat_task",
            "flat_user",
            "record_task",
            "record_user",
        )
    ]
    sessions = parsed_lines.groupBy(F.col("id").alias("logscan_id")).agg(
        F.min_by("file_name", "position").alias("file_name"),
        F.min_by("system_type", "position").alias("system_type"),
        F.min_by("writes_records", "position").alias("structured"),
        *first_non_null_exprs,
        F.min("flat_start").alias("flat_start"),
        F.min("record_start").alias("record_start"),
        F.max("flat_end").alias("flat_end"),
        F.max("record_end").alias("record_end"),
        F.count("flat_error").alias("flat_errors"),
        F.count("record_error").alias("record_errors"),
        F.bool_or("has_content").alias("has_content"),
        F.bool_or("success_marker").alias("success_marker"),
        F.bool_or("failure_marker").alias("failure_marker"),
    )

    is_structured = F.col("structured")
    resolved_fields = {
        name: F.when(is_structured, F.col(f"record_{name}")).otherwise(
            F.col(f"flat_{name}")
        )
        for name in ("task", "user", "start", "end", "errors")
    }
    # Status precedence: the tool's failure marker, then its success marker, then error lines.
    decided_by = (
        F.when(~is_structured & F.col("failure_marker"), "failure_marker")
        .when(~is_structured & F.col("success_marker"), "success_marker")
        .when(resolved_fields["errors"] > 0, "errors")
        .otherwise("default")
    )
    is_failed = decided_by.isin("failure_marker", "errors")

    seconds = (resolved_fields["end"] - resolved_fields["start"]).cast("long")
    days = F.floor(seconds / 86_400)
    hms = F.format_string(
        "%d:%02d:%02d",
        F.floor(seconds / 3_600) % 24,
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )
    duration = (
        F.when(days == 0, hms)
        .when(days == 1, F.format_string("1 day, %s", hms))
        .when(days > 1, F.format_string("%d days, %s", days, hms))
    )
    return sessions.withColumns(
        {
            "task_run_id": F.when(~is_structured, F.col("flat_run_id")),
            "task_name": F.nullif(
                resolved_fields["task"], F.lit(schemas.NOT_AVAILABLE)
            ),
            "username": F.nullif(resolved_fields["user"], F.lit(schemas.NOT_AVAILABLE)),
            "session_start_ts": resolved_fields["start"],
            "session_end_ts": resolved_fields["end"],
            "total_duration": duration,
            "run_status_code": F.when(is_failed, schemas.FAILED_CODE).otherwise(
                schemas.SUCCESS_CODE
            ),
            "run_status": F.when(is_failed, schemas.FAILED).otherwise(schemas.SUCCESS),
            "decided_by": decided_by,
        }
    )


def mentions(parsed_lines: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return each session's distinct values for the given kinds: error, warning, source or target.

    The result has one row per ``logscan_id``, ``kind`` and ``value``, with its ``first_line``.
    """
    stack_rows = []
    for kind in kinds:
        if kind in SIDES:
            pattern_indices = range(len(TABLE_NAME_PATTERNS))
            values = [
                (False, F.col(f"flat_{kind}")[index]) for index in pattern_indices
            ]
        else:
            values = [(False, F.col(f"flat_{kind}")), (True, F.col(f"record_{kind}"))]
        for is_structured, value in values:
            stack_rows.append((F.lit(kind), F.lit(is_structured), value))

    stacked = F.stack(
        F.lit(len(stack_rows)), *(column for row in stack_rows for column in row)
    )
    return (
        parsed_lines.select(
            "id", "line_number", stacked.alias("kind", "structured", "value")
        )
        .where(F.col("value").isNotNull())
        .groupBy("id", "structured", "kind", "value")
        .agg(F.min("line_number").alias("first_line"))
        .withColumn("part", F.floor(F.col("first_line") / PART_LINES))
        .join(session_parts(parsed_lines), ["id", "part", "structured"], "left_semi")
        .select(F.col("id").alias("logscan_id"), "kind", "value", "first_line")
    )


def attribute_statistics_to_tables(aggregated_lines: DataFrame) -> DataFrame:
    """Forward-fill the side and table name onto each session's statistics lines.

    Lines missing either value are dropped. This is the only step of the audit that depends on line
    order, and it processes load summary lines only.
    """
    summary_lines = aggregated_lines.where(F.col("load").isNotNull()).select(
        "id", "line_number", "copies", "load.*"
    )
    filled_lines = with_running_values(
        summary_lines,
        ["id"],
        ["position"],
        latest={"side": F.col("side"), "table_name": F.col("table_name")},
        slices=F.floor(F.col("line_number") / PART_LINES),
    )
    counts = {
        f"{name}_rows": F.col("numbers")[index] for index, name in enumerate(STATISTICS)
    }
    return (
        filled_lines.where(F.col("numbers").isNotNull() & F.col("side").isNotNull())
        .where(F.col("table_name") != "")
        .withColumns(counts)
    )


def with_row_counts(sessions: DataFrame, aggregated_lines: DataFrame) -> DataFrame:
    """Add four row totals and two JSON detail columns to rows of ``logscan_id`` and ``structured``.

    Every statistics line adds to the totals, and a total that overflows bigint is null. The detail
    lists tables in order of first appearance, each with its latest counts.
    """
    side = F.col("side")
    # format_string renders a null count as "null", which is also valid JSON.
    member_template = "%s: {" + ", ".join(f'"{name}": %d' for name in STATISTICS) + "}"
    latest_counts = [F.max_by(f"{name}_rows", "position") for name in STATISTICS]
    weighted_counts = {
        total: F.when(
            side == total_side,
            F.col(count_col).cast(schemas.WIDE_COUNT) * F.col("copies"),
        )
        for total, (total_side, count_col) in ROW_TOTALS.items()
    }
    json_members = {
        f"{name}_row_detail": F.when(side == name, F.struct("first_position", "member"))
        for name in SIDES
    }
    counts = (
        attribute_statistics_to_tables(aggregated_lines)
        .groupBy("id", "side", "table_name")
        .agg(
            F.min("position").alias("first_position"),
            F.format_string(
                member_template, quote_json_string(F.col("table_name")), *latest_counts
            ).alias("member"),
            *(F.sum(count).alias(total) for total, count in weighted_counts.items()),
        )
        .withColumn("member", escape_non_ascii(F.col("member")))
        .groupBy(F.col("id").alias("logscan_id"))
        .agg(
            *(F.sum(total).alias(total) for total in ROW_TOTALS),
            *(
                F.sort_array(F.collect_list(member))["member"].alias(detail)
                for detail, member in json_members.items()
            ),
        )
    )

    is_flat, output_cols = ~F.col("structured"), {}
    for total in ROW_TOTALS:
        output_cols[total] = F.zeroifnull(F.when(is_flat, F.col(total))).try_cast(
            "long"
        )
    for detail in json_members:
        body = F.concat_ws(", ", F.when(is_flat, F.col(detail)))
        output_cols[detail] = F.concat(F.lit("{"), body, F.lit("}"))
    return sessions.join(counts, "logscan_id", "left").withColumns(output_cols)


def audit_records(aggregated_lines: DataFrame) -> DataFrame:
    """Build the 22-column audit record for each non-blank session from pre-aggregated lines."""
    # Maps each JSON array column to the kind of value it holds and its default when empty.
    array_specs = {
        "source_name": ("source", "[]"),
        "target_name": ("target", "[]"),
        "warnings": ("warning", None),
        "error_message": ("error", schemas.NOT_AVAILABLE),
    }
    agg_exprs, json_cols = [], {}
    for name, (kind, default) in array_specs.items():
        # Values are already deduplicated, so a collected array is no larger than its output record.
        values = F.collect_list(
            F.when(F.col("kind") == kind, F.struct("value", "json"))
        )
        agg_exprs.append(F.sort_array(values)["json"].alias(name))
        json_array = F.concat(F.lit("["), F.array_join(name, ", "), F.lit("]"))
        json_cols[name] = F.when(F.size(name) > 0, json_array).otherwise(default)

    kinds = [kind for kind, _ in array_specs.values()]
    # Escape values before grouping by session, while they are still distributed across all tasks.
    escaped_values = mentions(aggregated_lines, kinds).withColumn(
        "json", escape_non_ascii(quote_json_string(F.col("value")))
    )
    session_arrays = escaped_values.groupBy("logscan_id").agg(*agg_exprs)
    return (
        with_row_counts(
            summarize_sessions(aggregated_lines).where(F.col("has_content")),
            aggregated_lines,
        )
        .join(session_arrays, "logscan_id", "left")
        .withColumns(json_cols)
        .withColumn(
            "lastupdated", F.to_timestamp_ntz(F.lit(datetime.now(UTC).isoformat()))
        )
        .select(schemas.AUDIT.names)
    )


# Jobs: the audit record and subsets of its fields


def audit_sessions(
    spark: SparkSession, data_dir: Dataset, output_path: str | None = None
) -> DataFrame:
    """Aggregate each non-blank session into an audit record and write the records to Parquet."""
    lines = read_table(spark, data_dir, "logscan_results")

    # Materialize so the text is parsed once; building the records takes several passes.
    parsed_lines = preaggregate_parsed_lines(line_readings(lines))
    parsed_lines_path = new_work_folder(spark, "readings")
    parsed_lines.write.parquet(parsed_lines_path)
    records = audit_records(
        spark.read.schema(parsed_lines.schema).parquet(parsed_lines_path)
    )

    output_path = output_path or new_work_folder(spark, "audit")
    records.write.parquet(output_path)
    return spark.read.schema(schemas.AUDIT).parquet(output_path)


def session_identity(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the first run ID, task name and user logged in each session."""
    lines = read_table(spark, data_dir, "logscan_results")
    sessions = summarize_sessions(line_readings(lines))
    return sessions.select("logscan_id", "task_run_id", "task_name", "username")


def session_times(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return each session's start, end and duration, derived from all timestamps in its lines."""
    lines = read_table(spark, data_dir, "logscan_results")
    sessions = summarize_sessions(line_readings(lines))
    return sessions.select(
        "logscan_id", "session_start_ts", "session_end_ts", "total_duration"
    )


def session_status(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return each session's run status and the rule that determined it."""
    lines = read_table(spark, data_dir, "logscan_results")
    sessions = summarize_sessions(line_readings(lines))
    return sessions.select("logscan_id", "run_status_code", "run_status", "decided_by")


def session_errors(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return each session's distinct error messages, without the leading date and logger prefix."""
    lines = read_table(spark, data_dir, "logscan_results")
    errors = mentions(line_readings(lines), ["error"])
    return errors.select("logscan_id", F.col("value").alias("message"), "first_line")


def session_warnings(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return each session's distinct warning messages, with ANSI escape codes removed."""
    lines = read_table(spark, data_dir, "logscan_results")
    warnings = mentions(line_readings(lines), ["warning"])
    return warnings.select("logscan_id", F.col("value").alias("message"), "first_line")


def session_sources_targets(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the distinct base names of each flat session's source and target tables."""
    lines = read_table(spark, data_dir, "logscan_results")
    return mentions(line_readings(lines), SIDES).select(
        "logscan_id", F.col("kind").alias("side"), F.col("value").alias("table_name")
    )


def session_row_counts(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return each session's source and target row totals, with per-table detail as JSON."""
    lines = read_table(spark, data_dir, "logscan_results")
    required_cols = [
        "id",
        "writes_records",
        "line_number",
        "position",
        "copies",
        "load",
    ]
    parsed_lines = preaggregate_parsed_lines(line_readings(lines).select(required_cols))
    parsed_lines_path = new_work_folder(spark, "readings")
    parsed_lines.write.parquet(parsed_lines_path)
    parsed_lines = spark.read.schema(parsed_lines.schema).parquet(parsed_lines_path)

    sessions = parsed_lines.groupBy(F.col("id").alias("logscan_id")).agg(
        F.min_by("writes_records", "position").alias("structured")
    )
    return with_row_counts(sessions, parsed_lines).drop("structured")


def mapped_session_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract session fields using the ``field_mappings`` table, so new fields need no new code."""
    lines = spark.read.schema(schemas.RESULTS).parquet(
        f"{data_dir}/logscan_results.parquet"
    )
    rules_df = spark.read.schema(schemas.FIELD_MAPPINGS).parquet(
        f"{data_dir}/field_mappings.parquet"
    )
    return mapped_fields(lines, rules_df)


def mapped_fields(lines: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Apply the rules, returning one row per ``logscan_id``, ``field_name`` and ``field_value``.

    A field keeps every match from its ``keep_all`` rules and the first match among its other rules.
    """
    spark = lines.sparkSession
    rules = rules_df.withColumn("system_type", F.upper("system_type")).take(
        MAX_SETTINGS + 1
    )
    if len(rules) > MAX_SETTINGS:
        raise ValueError(
            f"More than {MAX_SETTINGS} field rules; split them over several jobs."
        )

    # Inline the rules as literals in the plan, so each pattern is compiled once per task.
    match_structs = []
    for rule in rules:
        pattern = to_java_pattern(spark, rule.field_regex)
        if pattern is None:
            raise ValueError(
                f"Rule {rule.rule_id} has an invalid pattern: {rule.field_regex!r}"
            )
        value = extract_first_group(F.col("lower"), pattern)
        if rule.system_type is not None:
            value = F.when(F.col("system") == rule.system_type, value)
        match_structs.append(
            F.struct(
                F.lit(rule.rule_id), F.lit(rule.field_name), F.lit(rule.keep_all), value
            )
        )
    match_schema = (
        "struct<rule_id: bigint, field_name: string, keep_all: boolean, value: string>"
    )
    candidates = (
        lines.withColumn("lower", F.lower(F.btrim("matching_line", F.lit(WHITE_SPACE))))
        .withColumn("system", F.upper("system_type"))
        .withColumn("slots", F.array(*match_structs).cast(f"array<{match_schema}>"))
        .select(
            "id",
            "line_number",
            "scan_timestamp",
            F.inline(F.filter("slots", lambda match: match["value"] != "")),
        )
    )

    # Matches from first-only rules share one group per field; keep_all matches are grouped by value.
    return (
        candidates.groupBy(
            "id", "field_name", F.when(F.col("keep_all"), F.col("value"))
        )
        .agg(
            F.min(F.struct("line_number", "scan_timestamp", "rule_id", "value")).alias(
                "first"
            )
        )
        .groupBy(
            F.col("id").alias("logscan_id"),
            "field_name",
            F.col("first.value").alias("field_value"),
        )
        .agg(F.min("first.line_number").alias("first_line"))
    )


def read_field_rules(spark: SparkSession, rules_path: str) -> DataFrame:
    """Read field mapping rules from a file containing a JSON array."""
    return spark.read.json(
        rules_path, schemas.FIELD_MAPPINGS, multiLine=True, mode="FAILFAST"
    )


def with_mapped_fields(
    records: DataFrame, lines: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Add ``mapped_fields``: a JSON object mapping each session field to its sorted values."""
    values = F.sort_array(F.collect_list(F.struct("field_value", "json")))["json"]
    json_members = F.sort_array(F.collect_list(F.struct("field_name", "json")))["json"]
    json_key = escape_non_ascii(quote_json_string(F.col("field_name")))
    fields = (
        mapped_fields(lines, rules_df)
        .withColumn("json", escape_non_ascii(quote_json_string(F.col("field_value"))))
        # A session's values end up in one row anyway, so one shuffle serves both aggregations.
        .repartition("logscan_id")
        .groupBy("logscan_id", "field_name")
        .agg(F.array_join(values, ", ").alias("values"))
        .withColumn("json", F.format_string("%s: [%s]", json_key, "values"))
        .groupBy("logscan_id")
        .agg(
            F.format_string("{%s}", F.array_join(json_members, ", ")).alias(
                "mapped_fields"
            )
        )
    )
    return records.join(fields, "logscan_id", "left").fillna({"mapped_fields": "{}"})


# Jobs: line-level detail for audit records


def error_lines(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return distinct error candidate rows; ``is_error`` is false if a benign pattern matches."""
    lines = read_table(spark, data_dir, "logscan_results")
    lower = F.col("lower")
    return (
        # Using a generator stops Spark from re-evaluating lower() for each filter condition.
        lines.withColumn("lower", F.explode(F.array(F.lower("matching_line"))))
        .where(is_error_candidate(lower))
        .select(
            F.col("id").alias("logscan_id"),
            "line_number",
            "scan_timestamp",
            "matching_line",
            (~_matches_any(lower, BENIGN_PATTERNS)).alias("is_error"),
        )
        .distinct()
    )


def structured_records(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the distinct JSON records of structured sessions as typed fields with level flags."""
    lines = read_table(spark, data_dir, "logscan_results")
    structured_parts = session_parts(with_positions(lines)).where(F.col("structured"))

    fields = extract_record_fields(F.col("record"))
    record_array = F.array(parse_record(F.col("text")))
    return (
        lines.where(F.col("matching_line").contains("{"))
        .withColumn("text", F.btrim("matching_line", F.lit(WHITE_SPACE)))
        .withColumn("record", F.explode(F.array_compact(record_array)))
        .withColumns(fields)
        .select("id", "line_number", "scan_timestamp", *fields)
        .distinct()
        .withColumn("part", F.floor(F.col("line_number") / PART_LINES))
        .join(structured_parts, ["id", "part"], "left_semi")
        .select(
            F.col("id").alias("logscan_id"), "line_number", "scan_timestamp", *fields
        )
    )


def load_stat_lines(spark: SparkSession, data_dir: Dataset) -> DataFrame:
    """Return the statistics lines of flat sessions with their side and table, keeping duplicates."""
    lines = read_table(spark, data_dir, "logscan_results")
    required_cols = [
        "id",
        "writes_records",
        "line_number",
        "position",
        "copies",
        "load",
    ]
    parsed_lines = preaggregate_parsed_lines(line_readings(lines).select(required_cols))
    parsed_lines_path = new_work_folder(spark, "readings")
    parsed_lines.write.parquet(parsed_lines_path)
    parsed_lines = spark.read.schema(parsed_lines.schema).parquet(parsed_lines_path)

    flat_parts = session_parts(parsed_lines).where(~F.col("structured"))
    statistics = (
        attribute_statistics_to_tables(parsed_lines)
        .withColumn("part", F.floor(F.col("line_number") / PART_LINES))
        .join(flat_parts, ["id", "part"], "left_semi")
    )
    # Explode the exact duplicates merged above back into rows, splitting large counts across tasks.
    chunk_end = F.least(F.col("copies"), F.col("first_copy") + COPIES_PER_TASK - 1)
    chunk_starts = F.sequence(F.lit(1), "copies", F.lit(COPIES_PER_TASK))
    return (
        statistics.withColumn("first_copy", F.explode(chunk_starts))
        .repartition("id", "position", "first_copy")
        .withColumn("copy", F.explode(F.sequence("first_copy", chunk_end)))
        .select(
            F.col("id").alias("logscan_id"),
            "line_number",
            "side",
            "table_name",
            *(f"{name}_rows" for name in STATISTICS),
        )
    )


def first_error_context(
    spark: SparkSession, data_dir: Dataset, reach: int = 3
) -> DataFrame:
    """Return each failed flat session's first error line and ``reach`` lines before and after."""
    lines = read_table(spark, data_dir, "logscan_results")
    lines = lines.withColumn("part", F.floor(F.col("line_number") / PART_LINES))
    work_dir = new_work_folder(spark, "error-context")

    failed_sessions = (
        summarize_sessions(line_readings(lines))
        .where(~F.col("structured") & (F.col("run_status") == schemas.FAILED))
        .select(F.col("logscan_id").alias("id"))
    )
    failed_parts = lines.select("id", "part").distinct().join(failed_sessions, "id")
    failed_parts.write.parquet(f"{work_dir}/parts")
    failed_parts = spark.read.schema(failed_parts.schema).parquet(f"{work_dir}/parts")

    deduplicated_lines = (
        lines.join(failed_parts, ["id", "part"], "left_semi")
        .groupBy("id", "part", "line_number")
        .agg(F.min_by("matching_line", "scan_timestamp").alias("matching_line"))
        .withColumn("lower", F.lower("matching_line"))
        .withColumn("is_error", is_error_line(F.col("lower")))
        .drop("lower")
    )
    deduplicated_lines.write.parquet(f"{work_dir}/lines")
    deduplicated_lines = spark.read.schema(deduplicated_lines.schema).parquet(
        f"{work_dir}/lines"
    )

    first_errors = (
        deduplicated_lines.groupBy("id", "part")
        .agg(
            F.min(F.when(F.col("is_error"), F.col("line_number"))).alias("first_error")
        )
        .select(
            "id",
            "part",
            F.min("first_error").over(Window.partitionBy("id")).alias("anchor"),
        )
        .where(F.col("anchor").isNotNull())
    )
    # Spark applies the rank limit before the shuffle, so even a long session shuffles few rows.
    offset = F.col("line_number") - F.col("anchor")
    distance_window = Window.partitionBy("id", "direction").orderBy(F.abs(offset))
    return (
        deduplicated_lines.join(first_errors, ["id", "part"])
        .withColumn("direction", F.signum(offset).cast("int"))
        .withColumn("steps", F.row_number().over(distance_window))
        .where(F.col("steps") <= reach)
        .select(
            F.col("id").alias("logscan_id"),
            (F.col("direction") * F.col("steps")).alias("distance"),
            "line_number",
            "matching_line",
        )
    )
