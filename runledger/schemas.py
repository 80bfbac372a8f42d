"""Schemas of the tables that the jobs read and write. Log timestamps are timezone-naive."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Values of the audit table's status columns, and its placeholder for missing values.
SUCCESS_CODE, SUCCESS = 1, "Success"
FAILED_CODE, FAILED = 3, "Failed"
NOT_AVAILABLE = "NA"

# Row counts are summed in this type so that a bigint overflow yields null instead of an error.
WIDE_COUNT = DecimalType(19)

SCAN_CONFIG = StructType(
    [
        StructField("system_type", StringType()),
        StructField("key_words", StringType()),
        StructField("log_file_path", StringType()),
    ]
)

# Schema of the JSON config file, which uses uppercase keys.
SCAN_CONFIG_FILE = StructType(
    [
        StructField("SYSTEM_TYPE", StringType()),
        StructField("KEY_WORDS", StringType()),
        StructField("LOG_FILE_PATH", StringType()),
    ]
)

WATERMARKS = StructType(
    [StructField("system_type", StringType()), StructField("last_run", StringType())]
)

# Append-only watermark history. The latest ``stored_at`` takes precedence; nulls sort as oldest.
WATERMARK_HISTORY = StructType([*WATERMARKS, StructField("stored_at", TimestampType())])

FIELD_MAPPINGS = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("system_type", StringType()),
        StructField("field_name", StringType()),
        StructField("field_regex", StringType()),
        StructField("keep_all", BooleanType()),
    ]
)

LOG_FILES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("file_text", StringType()),
    ]
)

LOG_BLOCKS = StructType(
    [
        StructField("file_path", StringType()),
        StructField("block_no", LongType()),
        StructField("block_text", StringType()),
    ]
)

REGISTRY = StructType([StructField("file_name", StringType())])

RESULTS = StructType(
    [
        StructField("id", StringType()),
        StructField("file_name", StringType()),
        StructField("line_number", LongType()),
        StructField("line_timestamp", TimestampNTZType()),
        StructField("matching_line", StringType()),
        StructField("system_type", StringType()),
        StructField("scan_timestamp", TimestampNTZType()),
    ]
)

# The results table as written by the scanner: adds the file version and two partition columns.
SCANNED_RESULTS = StructType(
    [
        *RESULTS,
        StructField("modified_at", TimestampNTZType()),
        StructField("scan_day", DateType()),
        StructField("system", StringType()),
    ]
)

SCAN_JOURNAL = StructType(
    [
        StructField("scanned_at", TimestampNTZType()),
        StructField("id", StringType()),
        StructField("system_type", StringType()),
        StructField("file_path", StringType()),
        StructField("base_name", StringType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("size", LongType()),
        StructField("outcome", StringType()),
        StructField("stored_lines", LongType()),
        StructField("notice", StringType()),
        StructField("subject", StringType()),
    ]
)

# Cached matches for each block of a large flat log. ``reading`` is a hash of the scan's keywords.
MATCHED_LINE = StructType(
    [StructField("line_number", LongType()), StructField("line", StringType())]
)
FILTERED_BLOCKS = StructType(
    [
        StructField("system_type", StringType()),
        StructField("file_path", StringType()),
        StructField("block_no", LongType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("reading", StringType()),
        StructField("digest", BinaryType()),
        StructField("lines", IntegerType()),
        StructField("kept", ArrayType(MATCHED_LINE)),
    ]
)

# The loader's session index: the days on which each part of a session has rows.
SESSION_DAYS = StructType(
    [
        StructField("id", StringType()),
        StructField("part", LongType()),
        StructField("day", DateType()),
    ]
)

# The scan timestamp and file modification time (microseconds) up to which the index is complete.
INDEX_WATERMARK = StructType(
    [StructField("reach", TimestampNTZType()), StructField("written", LongType())]
)

AUDIT = StructType(
    [
        StructField("logscan_id", StringType()),
        StructField("file_name", StringType()),
        StructField("system_type", StringType()),
        StructField("source_name", StringType()),
        StructField("target_name", StringType()),
        StructField("task_run_id", StringType()),
        StructField("username", StringType()),
        StructField("task_name", StringType()),
        StructField("warnings", StringType()),
        StructField("session_start_ts", TimestampNTZType()),
        StructField("session_end_ts", TimestampNTZType()),
        StructField("total_duration", StringType()),
        StructField("source_row_detail", StringType()),
        StructField("target_row_detail", StringType()),
        StructField("source_success_rowcnt", LongType()),
        StructField("source_error_rowcnt", LongType()),
        StructField("target_success_rowcnt", LongType()),
        StructField("target_error_rowcnt", LongType()),
        StructField("error_message", StringType()),
        StructField("run_status_code", IntegerType()),
        StructField("run_status", StringType()),
        StructField("lastupdated", TimestampNTZType()),
    ]
)

# The audit table with field mapping rules. ``mapped_fields`` is null in rows that predate them.
MAPPED_AUDIT = StructType([*AUDIT, StructField("mapped_fields", StringType())])
