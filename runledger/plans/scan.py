"""Scan each system's log files and write the matching lines to the results table.

A system reads the files directly in its folder. Flat logs yield the lower-cased lines that match
one of the system's keywords, and CSV logs yield every well-formed record as a JSON object. Each
output row includes its original line number and the timestamp parsed from its content.

The module has five parts: file selection, flat and CSV parsing (whole files, or blocks for files
too large for a single value), full scans, the incremental scanner, and ad hoc scans of named files.
"""

import hashlib
import logging
from collections.abc import Collection, Sequence
from datetime import UTC, datetime, timedelta
from functools import cache, lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from runledger import schemas
from runledger.functions.json_text import escape_non_ascii, quote_json_string
from runledger.functions.text import (
    DATE_PATTERN,
    MIN_YEAR,
    PARENT_DIR_PATTERN,
    LINE_PATTERN,
    TIME_MILLIS_PATTERN,
    UNICODE_FLAGS,
    WHITE_SPACE,
    any_of,
    trim_whitespace,
)
from runledger.operators.ordered import with_running_values
from runledger.sources import tables
from runledger.sources.folders import (
    BLOCK_BYTES,
    describe_files,
    list_folders,
    read_blocks,
)
from runledger.sources.leases import ensure_leases_held, exclusive
from runledger.sources.lookups import KeyLookup
from runledger.sources.settings import (
    EPOCH,
    TIMESTAMP_FORMAT,
    System,
    load_systems,
    parse_keyword,
    read_systems,
)
from runledger.sources.state import read_state
from runledger.sources.storage import (
    Table,
    materialize,
    materialize_bucketed,
    path_exists,
    read_or_empty,
    scratch_folder,
    new_work_folder,
)

logger = logging.getLogger(__name__)

# File extensions to scan, the systems that write CSV regardless of extension, and the prefix of
# the separator lines that are dropped from flat logs.
LOG_EXTENSIONS = (".log", ".txt", ".csv", ".json", ".xml")
CSV_SYSTEMS = ("CDGC", "EXCEL")
SEPARATOR = "===="

MATCHED_LINE_COLUMNS = [
    "system_type",
    "file_name",
    "line_number",
    "line_timestamp",
    "matching_line",
]
SESSION_COLUMNS = ["id", "modified_at", *MATCHED_LINE_COLUMNS]
FILE_KEY = ["system_type", "file_path"]
BLOCK_KEY = ["system_type", "file_path", "block_no"]

# Running counts over a file's blocks are first computed within slices of this many block numbers.
BLOCKS_PER_SLICE = 1_024

# CSV blocks are bucketed in groups of 2**7 read consecutively by one task, with one file per group.
BUCKET_KEY_BITS = 7

# How far the clock that sets a log file's modification time may be ahead of the scanner's.
CLOCK_SKEW_TOLERANCE = timedelta(days=2)

JOURNAL_LAYOUT = tables.TableLayout(schemas.SCAN_JOURNAL, "id")
FILTERED_BLOCKS_LAYOUT = tables.TableLayout(schemas.FILTERED_BLOCKS, "file_path")

# Every CSV log has its own header and every record is numbered, including blank ones. Spark's CSV
# source requires one schema for all files and drops blank lines, so the text is parsed with regexes.
# A cell that starts with a quote may contain commas, doubled quotes and newlines up to its closing
# quote or the end of the text; anything after that quote is appended to the cell. Other quotes are
# literal. All quantifiers are possessive, which keeps matching linear and non-recursive on long cells.
CSV_QUOTED_CONTENT = '(?:[^"]++|"")*+'
CSV_CELL = rf'(?:"{CSV_QUOTED_CONTENT}"?+)?+[^,\n]*+'
CSV_RECORD = rf"(?!\z)({CSV_CELL}(?:,{CSV_CELL})*+)\n?"

# Matches a cell that is an ISO date or date-time; a trailing time zone is allowed but not captured.
CELL_TIME_OF_DAY = r"[0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)?)?"
CELL_TIMEZONE = " ?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
CELL_TIMESTAMP = (
    rf"\A{DATE_PATTERN}(?:\z|[T ]{CELL_TIME_OF_DAY}(?=(?:{CELL_TIMEZONE})?\z))"
)

# Whether a CSV block starts between records or inside a quoted cell. Also used as array indexes.
OUTSIDE, INSIDE = QUOTE_STATES = [0, 1]


# File selection


def join_logs_to_systems(
    files: DataFrame, systems: Sequence[System], keep_unread: bool = False
) -> DataFrame:
    """Return one row per log file and system that reads it, adding ``since_ts`` and ``is_csv``.

    With ``keep_unread``, all other files are retained too: files outside every system's folder have
    a null ``system_type``, and files with an unsupported extension have ``is_log`` set to false.
    """
    system_folders = {
        "folder": pa.array([system.folder for system in systems], "string"),
        "system_type": pa.array([system.name for system in systems], "string"),
        "since_ts": pa.array([system.since for system in systems], "timestamp[us]"),
    }
    # The number of systems is validated on load, so they are safe to broadcast.
    system_folders = files.sparkSession.createDataFrame(
        pa.table(system_folders),
        "folder string, system_type string, since_ts timestamp_ntz",
    )
    path = F.col("file_path")
    joined = (
        files.withColumn(
            "folder",
            F.when(path.contains("/"), F.regexp_extract(path, PARENT_DIR_PATTERN, 1)),
        )
        .join(F.broadcast(system_folders), "folder", "left" if keep_unread else "inner")
        .withColumn(
            "is_log", any_of(path.endswith(extension) for extension in LOG_EXTENSIONS)
        )
        .withColumn(
            "is_csv", F.upper("system_type").isin(*CSV_SYSTEMS) | path.endswith(".csv")
        )
        .drop("folder")
    )
    return joined if keep_unread else joined.where(F.col("is_log"))


# Flat logs


def split_flat_lines(logs: DataFrame) -> DataFrame:
    """Split flat logs into numbered, lower-cased lines and drop the separator lines."""
    lines = F.regexp_extract_all(F.lower("file_text"), F.lit(LINE_PATTERN), 1)
    return (
        logs.where(~F.col("is_csv"))
        .select("*", F.posexplode(lines).alias("place", "line"))
        .where(~F.col("line").startswith(SEPARATOR))
        .withColumn("line_number", F.col("place").cast("long") + 1)
        .drop("file_text", "place")
    )


def matches_keyword(systems: Sequence[System], line: Column) -> Column:
    """Return whether the lower-cased ``line`` matches a keyword of the row's ``system_type``."""
    system_type = F.col("system_type")
    system_matches = [
        F.when(system_type == system.name, system.hits(line)) for system in systems
    ]
    return F.coalesce(*system_matches, F.lit(False))


def scan_flat(logs: DataFrame, systems: Sequence[System]) -> DataFrame:
    """Return the flat log lines that match one of their system's keywords, without a shuffle."""
    return _with_result_columns(
        split_flat_lines(logs).where(matches_keyword(systems, F.col("line")))
    )


def _with_result_columns(matched_lines: DataFrame) -> DataFrame:
    """Add the result columns for each matched flat ``line``: file name, timestamp and trimmed text."""
    timestamp_text = F.col("shown_time")
    extracted = matched_lines.withColumn(
        "shown_time",
        F.regexp_extract("line", f"{DATE_PATTERN} {TIME_MILLIS_PATTERN}", 0),
    )
    return extracted.withColumns(
        {
            "file_name": F.col("file_path"),
            "line_timestamp": F.when(
                timestamp_text >= MIN_YEAR, timestamp_text.try_cast("timestamp_ntz")
            ),
            "matching_line": trim_whitespace(F.col("line")),
        }
    )


def scan_flat_blocks(blocks: DataFrame, systems: Sequence[System]) -> DataFrame:
    """Apply :func:`scan_flat` to files split at line boundaries into ``block_no`` and ``block_text``.

    Each block is scanned independently. Line numbers are then offset by a running total of the
    lines per block, so only the matched lines and one count per block are shuffled.
    """
    spark = blocks.sparkSession
    line_counts = blocks.where(~F.col("is_csv")).select(
        *BLOCK_KEY, F.regexp_count("block_text", F.lit(LINE_PATTERN)).alias("lines")
    )
    line_counts_path = new_work_folder(spark, "block-sizes")
    line_counts.write.parquet(line_counts_path)
    offsets = with_running_values(
        spark.read.schema(line_counts.schema).parquet(line_counts_path),
        FILE_KEY,
        ["block_no"],
        sums={"lines_before": F.col("lines")},
        inclusive=False,
        slices=F.floor(F.col("block_no") / BLOCKS_PER_SLICE),
    )
    return (
        scan_flat(blocks.withColumnRenamed("block_text", "file_text"), systems)
        .join(offsets, BLOCK_KEY, "left")
        .withColumn("line_number", F.col("lines_before") + F.col("line_number"))
    )


# CSV logs


def parse_csv_cells(record: Column) -> Column:
    """Split a record into unquoted cells. An empty record yields an empty array."""

    def unquote(cell: Column) -> Column:
        pattern = rf'(?s)\A"({CSV_QUOTED_CONTENT})"?(.*)'
        content = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
        trailing = F.regexp_extract(cell, pattern, 2)
        return F.when(cell.startswith('"'), F.concat(content, trailing)).otherwise(cell)

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({CSV_CELL})"), 1
    )
    return (
        F.when(record.contains('"'), F.transform(raw_cells, unquote))
        .when(record != "", F.split(record, ","))
        .when(record == "", F.array())
    )


@cache
def _record_cells_generator() -> Column:
    """Return a generator expression for the ``record``'s cells. Cached, as it is slow to build."""
    return F.explode(F.array(parse_csv_cells(F.col("record"))))


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Parse ``file_text`` into one row per record, with ``line_number``, ``cells`` and ``header``.

    The header is record 0. No shuffle is needed. Arrays are produced through ``explode``, because
    Spark would otherwise inline the parsing into every downstream filter that references them.
    """
    text = F.regexp_replace("file_text", r"\r\n?", "\n")
    return (
        files.where(F.col("file_text") != "")
        .withColumn(
            "records",
            F.explode(F.array(F.regexp_extract_all(text, F.lit(CSV_RECORD), 1))),
        )
        .withColumn("header", F.explode(F.array(parse_csv_cells(F.col("records")[0]))))
        .select("*", F.posexplode("records").alias("place", "record"))
        .withColumn("cells", _record_cells_generator())
        .withColumn("line_number", F.col("place").cast("long"))
        .drop("file_text", "records", "place", "record")
    )


def parse_csv_block_records(
    blocks: DataFrame,
    blocks_per_slice: int = BLOCKS_PER_SLICE,
    check_widths: bool = False,
) -> DataFrame:
    """Like :func:`parse_csv_records`, for files split at newlines that may be inside a quoted cell.

    The text is read twice and never shuffled. The first pass writes it to buckets, along with each
    block's quote state transitions and the record fragments at its two ends. These determine each
    block's start state, the headers and the records that span blocks. Start states and headers are
    then joined to the buckets, where the second pass parses each block independently.

    An unclosed quote turns the rest of its file into a single record. With ``check_widths``, the
    cells in each fragment are counted first, and a spanning record whose cell count differs from
    its header's is dropped without being reassembled.
    """
    file_columns = [
        name for name in blocks.columns if name not in ("block_no", "block_text")
    ]
    bucketed_blocks = materialize_bucketed(
        blocks.where(F.col("block_text") != "")
        .withColumn("block_text", F.regexp_replace("block_text", r"\r\n?", "\n"))
        .withColumn("effects", _block_state_transitions(F.col("block_text")))
        .withColumn("serial", F.monotonically_increasing_id())
        .withColumn("lot", F.shiftright("serial", BUCKET_KEY_BITS)),
        "lot",
        "csv-blocks",
    )
    start_states = materialize(
        _compute_block_start_states(bucketed_blocks, blocks_per_slice), "block-starts"
    )

    fragments = _extract_record_fragments(bucketed_blocks, start_states, file_columns)
    if check_widths:
        fragments = materialize(fragments, "record-pieces")
        record_key = [*FILE_KEY, "line_number"]
        fragment_key = [*BLOCK_KEY, "line_number"]
        widths = fragments.groupBy(record_key).agg(F.sum("commas").alias("commas"))
        header_widths = widths.where(F.col("line_number") == 0).drop("line_number")
        valid_records = widths.join(header_widths, [*FILE_KEY, "commas"])
        # Materialize the keys so that the join below partitions fragments by block, not by record.
        valid_keys = fragments.select(fragment_key).join(
            valid_records, record_key, "left_semi"
        )
        fragments = fragments.join(
            materialize(valid_keys, "fitting-pieces"), fragment_key, "left_semi"
        )

    sorted_fragments = F.sort_array(F.collect_list(F.struct("block_no", "record")))[
        "record"
    ]
    full_record = F.array_join(sorted_fragments, "").alias("record")
    assembled = materialize(
        fragments.groupBy(*file_columns, "line_number").agg(full_record), "cut-records"
    )
    headers = assembled.where(F.col("line_number") == 0).select(
        *FILE_KEY, parse_csv_cells(F.col("record")).alias("header")
    )

    records = F.regexp_extract_all(
        _prepend_opening_quote(F.col("block_text")), F.lit(CSV_RECORD), 1
    )
    is_fragment = (F.col("state") == INSIDE) & (F.col("place") == 0) | F.col(
        "record"
    ).endswith("\n")
    return (
        _join_stored_blocks(bucketed_blocks, start_states.join(headers, FILE_KEY))
        .select("*", F.posexplode(records).alias("place", "record"))
        .withColumn("line_number", F.col("records_before") + F.col("place"))
        .where(~is_fragment & (F.col("line_number") > 0))
        .select(*assembled.columns, "header")
        .unionByName(assembled.join(headers, FILE_KEY))
        .withColumn("cells", _record_cells_generator())
        .drop("record")
    )


def _block_state_transitions(text: Column) -> Column:
    """Return a block's state transition for each quote state that it may start in.

    A transition holds the ``end_state``, the number of records ``finished`` in the block, the first
    of them as ``head``, and the unterminated ``tail`` after the last. Stray quotes are literal, so
    counting quotes cannot determine the state; however, starting inside a cell is equivalent to
    prepending an opening quote.
    """

    def build_transition(
        end_state: Column, finished_count: Column, head: Column, tail: Column
    ) -> Column:
        return F.struct(
            end_state.alias("end_state"),
            finished_count.alias("finished"),
            F.when(finished_count > 0, head).alias("head"),
            F.when((finished_count > 0) & (end_state == INSIDE), tail).alias("tail"),
        )

    def transition_from_records(records: Column) -> Column:
        # Only a record that is unterminated at the end of the block keeps its trailing newline.
        last_record = F.element_at(records, -1)
        end_state = last_record.endswith("\n").cast("int")
        return build_transition(
            end_state, F.size(records) - end_state, records[0], last_record
        )

    text_by_state = F.array(text, F.concat(F.lit('"'), text))
    records_by_state = F.transform(
        text_by_state, lambda x: F.regexp_extract_all(x, F.lit(CSV_RECORD), 1)
    )
    # A block without quotes needs no parsing: the state is unchanged, and outside a quoted cell
    # each line is a record.
    first_line = F.substring_index(text, "\n", 1)
    empty = F.lit("")
    unquoted_transitions = F.array(
        build_transition(
            F.lit(OUTSIDE), F.regexp_count(text, F.lit(LINE_PATTERN)), first_line, empty
        ),
        build_transition(F.lit(INSIDE), F.lit(0), empty, empty),
    )
    return F.when(
        text.contains('"'), F.transform(records_by_state, transition_from_records)
    ).otherwise(unquoted_transitions)


def _compute_block_start_states(
    bucketed_blocks: DataFrame, blocks_per_slice: int
) -> DataFrame:
    """Compute each block's initial quote ``state`` and ``records_before`` and ``finished`` counts.

    Transitions are composed within each slice of blocks, for both states that the slice may start
    in, and then across slices.
    """
    candidates = bucketed_blocks.select(
        *BLOCK_KEY,
        "serial",
        F.col("effects.end_state").alias("end_states"),
        F.col("effects.finished").alias("counts"),
        F.floor(F.col("block_no") / blocks_per_slice).alias("slice"),
        F.explode(F.lit(QUOTE_STATES)).alias("assumed"),
    )
    local_states = _propagate_quote_states(
        candidates, [*FILE_KEY, "slice", "assumed"], "block_no", F.col("assumed")
    )
    state_conditions = [F.col("assumed") == state for state in QUOTE_STATES]
    last_states = [
        F.max_by("end_state", F.when(condition, F.col("block_no")))
        for condition in state_conditions
    ]
    totals = [
        F.sum(F.when(condition, F.col("finished"))) for condition in state_conditions
    ]
    slice_transitions = local_states.groupBy(*FILE_KEY, "slice").agg(
        F.array(*last_states).alias("end_states"), F.array(*totals).alias("counts")
    )
    slice_start_states = _propagate_quote_states(
        slice_transitions, FILE_KEY, "slice", F.lit(OUTSIDE)
    ).select(
        *FILE_KEY,
        "slice",
        F.col("state").alias("assumed"),
        F.col("records_before").alias("carried"),
    )
    return local_states.join(
        slice_start_states, [*FILE_KEY, "slice", "assumed"]
    ).select(
        *FILE_KEY,
        "serial",
        "state",
        "finished",
        (F.col("carried") + F.col("records_before")).alias("records_before"),
    )


def _propagate_quote_states(
    transitions: DataFrame, partition_by: list[str], order_by: str, first: Column
) -> DataFrame:
    """Propagate the quote state through rows with ``end_states`` and record ``counts`` per state.

    Each row preserves the state, flips it, or resets it to a fixed value. A row's start state is
    therefore the most recent reset value (or ``first``), flipped once for each flip since then.
    """
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_outside = F.col("end_states")[OUTSIDE]
    from_inside = F.col("end_states")[INSIDE]
    reset_state = F.when(from_outside == from_inside, from_outside + F.col("flips"))
    last_reset_state = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(preceding_rows), first
    )
    return (
        transitions.withColumn(
            "flips", F.count_if(from_outside > from_inside).over(preceding_rows)
        )
        .withColumn("state", ((last_reset_state + F.col("flips")) % 2).cast("int"))
        .withColumn("end_state", F.get("end_states", "state"))
        .withColumn("finished", F.get("counts", "state"))
        .withColumn(
            "records_before", F.zeroifnull(F.sum("finished").over(preceding_rows))
        )
    )


def _join_stored_blocks(
    bucketed_blocks: DataFrame, start_states: DataFrame
) -> DataFrame:
    """Join the bucketed blocks to ``start_states``, shuffling only the start states.

    ``lot`` must be the only join key for bucketing to apply, so serials are compared in a filter.
    """
    keyed_states = start_states.drop(*FILE_KEY).withColumn(
        "lot", F.shiftright("serial", BUCKET_KEY_BITS)
    )
    keyed_states = keyed_states.withColumnRenamed("serial", "own_serial").hint(
        "shuffle_hash"
    )
    return bucketed_blocks.join(keyed_states, "lot").where(
        F.col("serial") - F.col("own_serial") == 0
    )


def _prepend_opening_quote(text: Column) -> Column:
    """Prepend an opening quote to a block's text if its ``state`` is inside a quoted cell."""
    return F.concat(F.when(F.col("state") == INSIDE, '"').otherwise(""), text)


def _extract_record_fragments(
    bucketed_blocks: DataFrame, start_states: DataFrame, file_columns: list[str]
) -> DataFrame:
    """Extract each block's numbered fragments of headers and of records that span blocks.

    ``commas`` counts only cell delimiters, so it can be summed over a record's fragments. A block's
    text is needed only if no record ends in it; if there is no such block, Spark skips that read.
    """
    records_before = F.col("records_before")
    finished_count = F.col("finished")
    record = F.col("record")
    starts_inside = F.col("state") == INSIDE
    transition = F.get("effects", "state")
    head = (
        records_before,
        F.when(starts_inside | (records_before == 0), transition["head"]),
        starts_inside,
    )
    tail = records_before + finished_count, transition["tail"], F.lit(False)
    boundary_fragments = _join_stored_blocks(
        bucketed_blocks, start_states.where(finished_count > 0)
    ).select(
        *file_columns,
        "block_no",
        F.stack(F.lit(2), *head, *tail).alias("line_number", "record", "continued"),
    )
    whole_block_fragments = _join_stored_blocks(
        bucketed_blocks, start_states.where(finished_count == 0)
    ).select(
        *file_columns,
        "block_no",
        records_before,
        _prepend_opening_quote(F.col("block_text")),
        starts_inside,
    )
    n_cells = F.regexp_count(F.concat(F.lit(","), record), F.lit(f",{CSV_CELL}"))
    original_text = F.when(F.col("continued"), F.substr(record, F.lit(2))).otherwise(
        record
    )
    fragments = boundary_fragments.where(record.isNotNull()).union(
        whole_block_fragments
    )
    return fragments.withColumns({"commas": n_cells - 1, "record": original_text}).drop(
        "continued"
    )


def scan_records(records: DataFrame) -> DataFrame:
    """Serialize as JSON each CSV record with as many cells as its header. Keywords do not apply."""
    record_json, normalized_timestamp = _record_json_and_timestamp()
    n_cells = F.size("cells")
    timestamp_text = F.col("shown_time")
    line_timestamp = F.when(
        timestamp_text >= MIN_YEAR, timestamp_text.try_cast("timestamp_ntz")
    )
    return (
        records.where(
            (F.col("line_number") > 0) & (n_cells > 0) & (n_cells == F.size("header"))
        )
        .withColumns(
            {"shown_time": normalized_timestamp, "file_name": F.col("file_path")}
        )
        .withColumns({"line_timestamp": line_timestamp, "matching_line": record_json})
    )


@cache
def _record_json_and_timestamp() -> tuple[Column, Column]:
    """Return a record's ``cells`` as JSON keyed by ``header``, and its castable timestamp string."""
    header, cells = F.col("header"), F.col("cells")

    def format_plain_member(name: Column, value: Column) -> Column:
        return F.concat(F.lit('"'), name, F.lit('": "'), value, F.lit('"'))

    def format_escaped_member(name: Column) -> Column:
        """Format an escaped JSON member. A duplicate name keeps its first position and last value."""
        index_from_end = F.array_position(F.reverse(header), name).cast("int")
        return F.concat(
            quote_json_string(name),
            F.lit(": "),
            quote_json_string(F.element_at(cells, -index_from_end)),
        )

    distinct_names = F.array_distinct(header)
    all_text = F.concat_ws("", header, cells)
    needs_dedup_or_escaping = (
        (F.size(distinct_names) < F.size(header))
        | all_text.contains('"')
        | all_text.contains("\\")
    )
    members = F.when(
        needs_dedup_or_escaping, F.transform(distinct_names, format_escaped_member)
    ).otherwise(F.zip_with(header, cells, format_plain_member))
    record_json = F.concat(F.lit("{"), F.array_join(members, ", "), F.lit("}"))

    first_date_cell = F.get(
        F.filter(
            cells, lambda cell: cell.rlike(rf"{UNICODE_FLAGS}\A\s*{DATE_PATTERN}")
        ),
        0,
    )
    # Spark's cast supports neither a comma as the decimal separator nor an hour without minutes.
    raw_timestamp = F.regexp_extract(
        F.btrim(first_date_cell, F.lit(WHITE_SPACE)), CELL_TIMESTAMP, 0
    )
    normalized_timestamp = F.regexp_replace(
        F.translate(raw_timestamp, ",", "."), r"\A.{13}\z", "$0:00"
    )
    return escape_non_ascii(record_json), normalized_timestamp


# Full scans, which ignore watermarks


def scan_flat_logs(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the keyword-matching lines of all flat logs and return the written table."""
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    systems = load_systems(config)
    lines = scan_flat(join_logs_to_systems(files, systems), systems).select(
        MATCHED_LINE_COLUMNS
    )

    output_path = output_path or new_work_folder(spark, "results")
    lines.write.parquet(output_path)
    return spark.read.schema(lines.schema).parquet(output_path)


def scan_csv_logs(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the well-formed records of all CSV logs as JSON and return the written table."""
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    logs = join_logs_to_systems(files, load_systems(config)).where(F.col("is_csv"))
    lines = scan_records(parse_csv_records(logs)).select(MATCHED_LINE_COLUMNS)

    output_path = output_path or new_work_folder(spark, "results")
    lines.write.parquet(output_path)
    return spark.read.schema(lines.schema).parquet(output_path)


def scan_large_flat_logs(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the matching lines of flat logs stored as blocks, with file-level line numbers."""
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    blocks = spark.read.schema(schemas.LOG_BLOCKS).parquet(
        f"{data_dir}/log_blocks.parquet"
    )
    systems = load_systems(config)
    lines = scan_flat_blocks(join_logs_to_systems(blocks, systems), systems).select(
        MATCHED_LINE_COLUMNS
    )

    output_path = output_path or new_work_folder(spark, "results")
    lines.write.parquet(output_path)
    return spark.read.schema(lines.schema).parquet(output_path)


def scan_large_csv_logs(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the records of CSV logs stored as blocks, with file-level record numbers."""
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    blocks = spark.read.schema(schemas.LOG_BLOCKS).parquet(
        f"{data_dir}/log_blocks.parquet"
    )
    logs = join_logs_to_systems(blocks, load_systems(config)).where(F.col("is_csv"))
    lines = scan_records(parse_csv_block_records(logs)).select(MATCHED_LINE_COLUMNS)

    output_path = output_path or new_work_folder(spark, "results")
    lines.write.parquet(output_path)
    return spark.read.schema(lines.schema).parquet(output_path)


def scan_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2024-10-27 00:00:00",
    end: str | None = "2024-10-29 00:00:00",
) -> DataFrame:
    """Return the matched lines of all logs within a time range, e.g. to investigate an incident."""
    in_period = period_filter(start, end)
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    systems = load_systems(config)
    logs = join_logs_to_systems(files, systems)

    flat_lines = scan_flat(logs, systems).select(MATCHED_LINE_COLUMNS)
    csv_lines = scan_records(parse_csv_records(logs.where(F.col("is_csv")))).select(
        MATCHED_LINE_COLUMNS
    )
    return flat_lines.unionByName(csv_lines).where(in_period)


def period_filter(start: str | None, end: str | None) -> Column:
    """Build a predicate for lines whose timestamp is null or within the optional, inclusive bounds.

    Raises ``ValueError`` if a bound is not formatted as ``YYYY-MM-DD HH:MM:SS``.
    """
    if not start and not end:
        return F.lit(True)
    lower_bound = datetime.strptime(start, TIMESTAMP_FORMAT) if start else datetime.min
    upper_bound = datetime.strptime(end, TIMESTAMP_FORMAT) if end else datetime.max
    bounds = [
        F.to_timestamp_ntz(F.lit(str(bound))) for bound in (lower_bound, upper_bound)
    ]
    return F.coalesce(F.col("line_timestamp").between(*bounds), F.lit(True))


# Incremental scanner


def run_scan(
    spark: SparkSession,
    config_path: str,
    state_path: str,
    results_path: str,
    *,
    log_root: str = ".",
    file_times_path: str | None = None,
    inventory_path: str | None = None,
    listing_tasks: int = 1,
    start: str | None = None,
    end: str | None = None,
    use_patterns: bool = True,
    **options,
) -> DataFrame:
    """Scan the new files in the folders listed in a JSON config and return the run's journal.

    Relative folders are resolved against ``log_root``, and ``results_path`` may be a ``Table``. With
    ``start`` or ``end``, only lines in that period are stored, and the next scan still reads the
    files in full. See ``list_folders`` for very large folders, and :func:`scan_new_files` for the
    other ``options``. Concurrent scans run one at a time.
    """
    in_period = period_filter(start, end) if start or end else None
    with exclusive(spark, state_path, results_path), scratch_folder(spark, "scan"):
        systems = read_systems(
            spark, config_path, f"{state_path}/watermarks", use_patterns
        )
        folders = sorted({system.folder for system in systems})
        listing, missing_folders = list_folders(
            spark, log_root, folders, file_times_path, inventory_path, listing_tasks
        )

        options |= {"in_period": in_period, "missing_folders": missing_folders}
        journal = scan_new_files(listing, systems, state_path, results_path, **options)
        if in_period is None:
            store_watermarks(journal, systems, state_path)
    return journal


def scan_new_files(
    files: DataFrame,
    systems: Sequence[System],
    state_path: str,
    results_path: str,
    *,
    registry_path: str | None = None,
    in_period: Column | None = None,
    by_version: bool = False,
    retry_unreadable: bool = False,
    missing_folders: Collection[str] = (),
    errors: str = "replace",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Store the matched lines of the new files in a listing, or in a table with ``file_text``.

    A file is new if it was modified after its system's watermark or, with ``by_version``, if its
    path and modification time are not in the journal. ``retry_unreadable`` also includes files that
    no previous run could read. With a ``registry_path``, files whose base name has already been
    scanned are skipped.

    Lines are written first, then the registry and the journal; :func:`store_watermarks` runs last.
    A file version that the journal marks as stored is not read again, and for any other only the
    missing lines are appended. A run interrupted at any point is therefore safe to rerun.

    Returns the run's journal entries: the ``outcome`` and ``stored_lines`` per system and new file,
    and a ``notice`` for any problem. A run with no work writes nothing and returns only its
    configuration warnings.
    """
    spark = files.sparkSession
    journal_path = f"{state_path}/journal"
    is_scanned = F.col("outcome") == "scanned"
    logs = join_logs_to_systems(files, systems).withColumn("id", session_id())
    if not (by_version or retry_unreadable):
        logs = logs.where(F.col("modified_at") > F.col("since_ts"))

    with exclusive(spark, state_path, results_path), scratch_folder(spark, "scan"):
        now = datetime.now(UTC)
        scanned_at = F.to_timestamp_ntz(F.lit(now.isoformat()))
        config_warnings = _report_config_warnings(
            spark, systems, missing_folders
        ).withColumn("scanned_at", scanned_at)

        # Files from the same second as the watermark reappear in every run; alone, they are a no-op.
        plan = _plan_scan(
            logs, journal_path, registry_path, by_version, retry_unreadable
        )
        advances_watermark = F.col("modified_at") >= F.col("since_ts") + F.expr(
            "INTERVAL 1 SECOND"
        )
        has_work, oldest = plan.agg(
            F.bool_or(is_scanned | ~F.col("is_known") | advances_watermark),
            F.min(F.when(is_scanned, F.col("modified_at"))),
        ).first()
        if not has_work:
            return config_warnings

        if "file_text" not in logs.columns:
            logs = plan.where(is_scanned).select(logs.columns)
        elif registry_path or retry_unreadable or path_exists(spark, journal_path):
            # Materialize the skipped ids so their size is known and a small set can be anti-joined without shuffling text.
            skipped_ids = logs.select("id").join(
                plan.where(is_scanned), "id", "left_anti"
            )
            logs = logs.join(
                materialize(skipped_ids, "skipped-files"), "id", "left_anti"
            )
        lines, unreadable = extract_matched_lines(
            logs, systems, errors, block_bytes, f"{state_path}/blocks"
        )
        if in_period is not None:
            lines = lines.where(in_period)
        line_counts = append_missing_lines(
            lines, plan.where(is_scanned), oldest or datetime.max, results_path, now
        )

        if registry_path and in_period is None:
            scanned_names = plan.where(is_scanned).select(
                F.col("base_name").alias("file_name")
            )
            scanned_names.write.parquet(registry_path, mode="append")

        # Record each file's outcome, based on what the results table now contains.
        notice = F.when(F.col("unreadable"), "unreadable_file").when(
            is_scanned & F.col("stored_lines").isNull(), "no_match"
        )
        entries = (
            plan.join(line_counts, "id", "left")
            .join(unreadable, "id", "left")
            .withColumns({"notice": notice, "scanned_at": scanned_at})
            .withColumn(
                "subject", F.when(F.col("notice").isNotNull(), F.col("file_path"))
            )
            .fillna({"stored_lines": 0})
            .select(schemas.SCAN_JOURNAL.names)
            .unionByName(config_warnings)
        )
        if in_period is not None:
            entries = entries.replace("scanned", "scanned_in_part", "outcome")
        tables.append(entries, journal_path, JOURNAL_LAYOUT)

    journal = read_or_empty(
        spark, journal_path, schemas.SCAN_JOURNAL, written_since=now
    )
    return journal.where(F.col("scanned_at") == scanned_at)


def _plan_scan(
    logs: DataFrame,
    journal_path: str,
    registry_path: str | None,
    by_version: bool,
    retry_unreadable: bool,
) -> DataFrame:
    """Determine each new file's ``outcome`` and ``is_known`` flag from file metadata alone."""
    spark = logs.sparkSession
    is_scanned = F.col("outcome") == "scanned"
    notice = F.col("notice")
    plan = logs.drop("file_text")
    if "size" not in plan.columns:
        plan = plan.withColumn("size", F.lit(None).cast("long"))

    entries = read_state(spark, journal_path, schemas.SCAN_JOURNAL)
    if path_exists(spark, journal_path):
        oldest = plan.agg(F.min("modified_at")).first()[0] or datetime.max
        entries = entries.where(
            F.col("modified_at") >= F.to_timestamp_ntz(F.lit(str(oldest)))
        )
        entries = KeyLookup(plan.select("id")).narrow(entries)
    history = (
        entries.where(F.col("outcome") != "scanned_in_part")
        .groupBy("id")
        .agg(
            F.bool_or(is_scanned & notice.isNull()).alias("has_lines"),
            F.max(F.when(is_scanned, F.col("size"))).alias("scanned_size"),
            F.bool_and(F.when(is_scanned, notice.eqNullSafe("unreadable_file"))).alias(
                "never_read"
            ),
        )
    )

    never_read = F.col("never_read")
    is_new = (
        never_read.isNull() if by_version else F.col("modified_at") > F.col("since_ts")
    )
    should_retry = never_read & F.lit(retry_unreadable)
    plan = (
        plan.join(history, "id", "left")
        .where(is_new | should_retry)
        .withColumn("base_name", F.substring_index("file_path", "/", -1))
        .withColumn("outcome", F.lit("scanned"))
    )
    if registry_path:
        plan = _registry_outcomes(plan, registry_path)
    is_processed = F.col("has_lines") | (F.col("scanned_size") == F.col("size"))
    outcome = F.when(should_retry, "scanned").when(
        is_scanned & is_processed, "already_stored"
    )
    plan = plan.withColumns(
        {
            "outcome": outcome.otherwise(F.col("outcome")),
            "is_known": F.col("has_lines").isNotNull(),
        }
    )
    return materialize(plan, "plan")


def store_watermarks(
    journal: DataFrame, systems: Sequence[System], state_path: str
) -> None:
    """Advance each system's watermark to the run's latest file, even if skipped or unreadable.

    The timestamp is truncated to whole seconds. A late or retried file never moves a watermark back.
    """
    is_newer = any_of(
        (F.col("system_type") == system.name)
        & (F.col("modified_at") > F.to_timestamp_ntz(F.lit(str(system.since))))
        for system in systems
    )
    if journal.where(is_newer).isEmpty():
        return
    ensure_leases_held()
    latest_modified_at = F.substring_index(F.max("modified_at").cast("string"), ".", 1)
    new_watermarks = (
        journal.where(is_newer)
        .groupBy("system_type")
        .agg(
            latest_modified_at.alias("last_run"),
            F.current_timestamp().alias("stored_at"),
        )
    )
    new_watermarks.write.parquet(f"{state_path}/watermarks", mode="append")


def extract_matched_lines(
    logs: DataFrame,
    systems: Sequence[System],
    errors: str = "replace",
    block_bytes: int = BLOCK_BYTES,
    blocks_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the matched lines of logs with a session ``id``, and the ids of ``unreadable`` logs.

    Logs without ``file_text`` are read from their files exactly once, since live logs grow and
    rotate. A flat block is filtered by the task that reads it, so only its matched lines and line
    count are written. CSV text is written unfiltered, since all of its records are kept anyway.

    A growing log gets a new session each time, but most of its blocks are unchanged. The table at
    ``blocks_path`` caches the result and digest of each full block of a large flat log. As long as
    the digest and the keywords are unchanged, the block is neither decoded nor searched again.
    """
    spark = logs.sparkSession
    is_csv = F.col("is_csv")
    is_large = F.col("is_large")
    if "file_text" in logs.columns:
        flat_lines = scan_flat(logs, systems).select(SESSION_COLUMNS)
        csv_lines = scan_records(parse_csv_records(logs.where(is_csv))).select(
            SESSION_COLUMNS
        )
        read_status = logs.select("id", F.col("file_text").isNull().alias("unreadable"))
        return flat_lines.unionByName(csv_lines), read_status.where(F.col("unreadable"))

    search_configs = tuple(
        System(system.name, system.folder, system.keywords) for system in systems
    )
    config_hash = hashlib.sha256(repr([errors, search_configs]).encode()).hexdigest()
    cached_digests = None
    if blocks_path and path_exists(spark, blocks_path):
        large_files = KeyLookup(
            logs.where(F.col("size") > block_bytes).select("file_path")
        )
        cached_blocks = read_or_empty(spark, blocks_path, schemas.FILTERED_BLOCKS)
        cached_blocks = large_files.narrow(
            cached_blocks.where(F.col("reading") == config_hash)
        )
        latest_digest = F.max_by("digest", "modified_at").alias("known_digest")
        cached_digests = cached_blocks.groupBy(BLOCK_KEY).agg(latest_digest)

    blocks, has_large_files = read_blocks(logs, errors, block_bytes, cached_digests)
    all_lines = F.when(
        ~is_csv, F.regexp_extract_all(F.lower("block_text"), F.lit(LINE_PATTERN), 1)
    )
    session_key = ["id", "modified_at", *FILE_KEY]
    filtered_blocks = blocks.withColumn("all_lines", all_lines).select(
        *session_key,
        "block_no",
        "is_csv",
        "digest",
        (F.col("digest") == F.col("known_digest"))
        .eqNullSafe(True)
        .alias("is_unchanged"),
        (F.col("size") > block_bytes).alias("is_large"),
        (F.col("size") > (F.col("block_no") + 1) * block_bytes).alias("is_full"),
        F.col("block_text").isNull().alias("unreadable"),
        F.size("all_lines").alias("lines"),
        _numbered_matches(search_configs).alias("kept"),
        F.when(is_csv, F.col("block_text")).alias("block_text"),
    )
    filtered_blocks = materialize(filtered_blocks, "sifted-blocks")
    unreadable = (
        filtered_blocks.where(F.col("unreadable")).select("id", "unreadable").distinct()
    )

    small_files = filtered_blocks.where(~is_large)
    small_csv_files = small_files.where(is_csv).select(
        *session_key, F.col("block_text").alias("file_text")
    )
    small_flat_lines = small_files.select(*session_key, F.inline("kept"))
    result_dfs = [
        _with_result_columns(small_flat_lines),
        scan_records(parse_csv_records(small_csv_files)),
    ]
    if has_large_files:
        large_file_blocks = filtered_blocks.where(is_large)
        if not large_file_blocks.where(F.col("unreadable")).isEmpty():
            large_file_blocks = large_file_blocks.join(
                materialize(unreadable, "unreadable-files"), "id", "left_anti"
            )
        flat_blocks = large_file_blocks.where(~is_csv & ~F.col("is_unchanged"))
        blocks_to_cache = flat_blocks.where(F.col("is_full")).withColumn(
            "reading", F.lit(config_hash)
        )
        if blocks_path and not blocks_to_cache.isEmpty():
            tables.append(
                blocks_to_cache.select(schemas.FILTERED_BLOCKS.names),
                blocks_path,
                FILTERED_BLOCKS_LAYOUT,
            )
        if cached_digests is not None:
            cache_key = [*BLOCK_KEY, "digest"]
            cached_results = cached_blocks.select(*cache_key, "lines", "kept")
            unchanged_blocks = large_file_blocks.where(F.col("is_unchanged")).drop(
                "lines", "kept"
            )
            cache_hits = unchanged_blocks.join(
                cached_results, cache_key
            ).dropDuplicates(cache_key)
            flat_blocks = flat_blocks.unionByName(cache_hits)
        offsets = with_running_values(
            flat_blocks,
            FILE_KEY,
            ["block_no"],
            sums={"lines_before": F.col("lines")},
            inclusive=False,
            slices=F.floor(F.col("block_no") / BLOCKS_PER_SLICE),
        )
        flat_lines = offsets.select(
            *session_key, "lines_before", F.inline("kept")
        ).withColumn("line_number", F.col("lines_before") + F.col("line_number"))
        csv_blocks = large_file_blocks.where(is_csv).select(
            *session_key, "block_no", "block_text"
        )
        result_dfs += [
            _with_result_columns(flat_lines),
            scan_records(parse_csv_block_records(csv_blocks, check_widths=True)),
        ]
    lines = reduce(
        DataFrame.unionByName, [df.select(SESSION_COLUMNS) for df in result_dfs]
    )
    return lines, unreadable


@lru_cache(maxsize=1)
def _numbered_matches(systems: tuple[System, ...]) -> Column:
    """Return the matches in ``all_lines`` with line numbers. Cached, as a watch calls it per batch."""

    def number_if_matched(line: Column, index: Column) -> Column:
        is_match = ~line.startswith(SEPARATOR) & matches_keyword(systems, line)
        line_number = index.cast("long") + 1
        return F.when(
            is_match, F.struct(line_number.alias("line_number"), line.alias("line"))
        )

    return F.array_compact(F.transform("all_lines", number_if_matched))


def session_id() -> Column:
    """Return a deterministic id for one system's scan of one file version."""
    version_key = F.concat_ws(
        "\0", "system_type", "file_path", F.col("modified_at").cast("string")
    )
    return F.substring(F.sha2(version_key, 256), 1, 32)


def filter_scanned_after(results: DataFrame, moment: datetime) -> DataFrame:
    """Return the rows stored strictly after ``moment``, pruning the partitions of earlier days."""
    cutoff = F.to_timestamp_ntz(F.lit(str(moment)))
    if "scan_day" in results.columns:
        results = results.where(F.col("scan_day") >= cutoff.cast("date"))
    return results.where(F.col("scan_timestamp") > cutoff)


def read_results_since(
    spark: SparkSession, results_path: str, oldest: datetime
) -> DataFrame:
    """Read a small subset of the results that includes all file versions from ``oldest`` onward.

    A line's scan time is never before its file's modification time, unless that is in the future.
    """
    is_past = oldest <= datetime.now(UTC).replace(tzinfo=None)
    since = (max(oldest, EPOCH) if is_past else EPOCH) - CLOCK_SKEW_TOLERANCE
    results = filter_scanned_after(
        read_or_empty(spark, results_path, schemas.SCANNED_RESULTS, since), since
    )
    is_recent = F.col("modified_at") >= F.to_timestamp_ntz(F.lit(str(oldest)))
    return results.where(is_recent) if "modified_at" in results.columns else results


def append_missing_lines(
    lines: DataFrame,
    sessions: DataFrame,
    oldest: datetime,
    results_path: str,
    now: datetime,
) -> DataFrame:
    """Append the scanned lines that are not already stored, with ``now`` as their scan time.

    ``sessions`` holds their ids, and ``oldest`` is their earliest file modification time. Together
    these prune nearly all of the table. The remainder, usually empty, is materialized so that its
    size is known and the anti-join does not shuffle the new lines. A ``Table`` keeps its own columns
    and layout. Returns each ``id`` that has lines, its ``newest_scan`` and the number of newly
    ``stored_lines``.
    """
    spark = lines.sparkSession
    now = now.replace(tzinfo=None)
    scanned_at = F.to_timestamp_ntz(F.lit(str(now)))

    existing = read_results_since(spark, results_path, oldest)
    existing = existing.select("id", "line_number", "scan_timestamp")
    if isinstance(results_path, Table) or path_exists(spark, results_path):
        existing = materialize(
            KeyLookup(sessions.select("id")).find(existing), "stored-lines"
        )
        lines = lines.join(existing, ["id", "line_number"], "left_anti")
    lines = lines.withColumn("scan_timestamp", scanned_at)
    tables.append(
        lines.select(*schemas.RESULTS.names, "modified_at"),
        results_path,
        tables.RESULTS_LAYOUT,
    )

    is_appended = F.col("scan_timestamp") == scanned_at
    results = read_or_empty(
        spark, results_path, schemas.SCANNED_RESULTS, written_since=now
    )
    appended = filter_scanned_after(results, now - timedelta.resolution).where(
        is_appended
    )
    return (
        appended.select(existing.columns)
        .union(existing)
        .groupBy("id")
        .agg(
            F.max("scan_timestamp").alias("newest_scan"),
            F.count_if(is_appended).alias("stored_lines"),
        )
    )


def _registry_outcomes(plan: DataFrame, registry_path: str) -> DataFrame:
    """Skip files whose base name is already registered, and all but the first file per new name.

    The registry tracks neither folders nor systems. A name occurs at most once per system, so the
    window partitions stay small.
    """
    spark = plan.sparkSession
    row_number = F.row_number().over(Window.partitionBy("base_name").orderBy(*FILE_KEY))
    plan = plan.withColumn(
        "outcome", F.when(row_number == 1, "scanned").otherwise("name_taken")
    )
    if not path_exists(spark, registry_path):
        return plan
    registered = (
        spark.read.schema(schemas.REGISTRY)
        .parquet(registry_path)
        .select(
            F.col("file_name").alias("base_name"), F.lit("registered").alias("known")
        )
        .distinct()
    )
    return (
        plan.join(registered, "base_name", "left")
        .withColumn("outcome", F.coalesce("known", "outcome"))
        .drop("known")
    )


def _report_config_warnings(
    spark: SparkSession, systems: Sequence[System], missing_folders: Collection[str]
) -> DataFrame:
    """Log malformed watermarks, invalid patterns and missing folders, and return them as rows."""
    notices = []
    for system in systems:
        if system.malformed_watermark:
            notices.append(
                (system.name, "malformed_watermark", system.malformed_watermark)
            )
        if system.folder in missing_folders:
            notices.append((system.name, "missing_folder", system.folder))
        invalid_patterns = [
            keyword.text for keyword in system.keywords if not keyword.valid
        ]
        notices += [
            (system.name, "invalid_pattern", pattern) for pattern in invalid_patterns
        ]
    for notice in notices:
        logger.warning("%s: %s %r", *notice)
    entries = [
        dict(zip(["system_type", "notice", "subject"], notice)) for notice in notices
    ]
    arrow_schema = to_arrow_schema(schemas.SCAN_JOURNAL)
    return spark.createDataFrame(
        pa.Table.from_pylist(entries, arrow_schema), schemas.SCAN_JOURNAL
    )


def scan_skip_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scanner in registry mode on a copy of a dataset's state; return each file's outcome."""
    config = spark.read.schema(schemas.SCAN_CONFIG).parquet(
        f"{data_dir}/scan_config.parquet"
    )
    files = spark.read.schema(schemas.LOG_FILES).parquet(
        f"{data_dir}/log_files.parquet"
    )
    watermarks = spark.read.parquet(f"{data_dir}/run_watermarks.parquet")
    registry = spark.read.schema(schemas.REGISTRY).parquet(
        f"{data_dir}/processed_logfiles.parquet"
    )
    work_dir = new_work_folder(spark, "scanner")
    watermarks.write.parquet(f"{work_dir}/state/watermarks")
    registry.write.parquet(f"{work_dir}/registry")

    systems = load_systems(config, f"{work_dir}/state/watermarks")
    journal = scan_new_files(
        files,
        systems,
        f"{work_dir}/state",
        f"{work_dir}/results",
        registry_path=f"{work_dir}/registry",
    )
    store_watermarks(journal, systems, f"{work_dir}/state")
    return journal.where(F.col("id").isNotNull()).select(
        *FILE_KEY, "base_name", "outcome", "stored_lines"
    )


# Ad hoc scans


def scan_files(
    spark: SparkSession,
    paths: str | Sequence[str] | DataFrame,
    keywords: Sequence[str],
    system_type: str,
    results_path: str,
    *,
    log_root: str = ".",
    use_patterns: bool = False,
    start: str | None = None,
    end: str | None = None,
    errors: str = "replace",
) -> DataFrame:
    """Append the matched lines of the given files, regardless of extension, without scanner state.

    A large set of paths can be passed as a DataFrame with a ``file_path`` column. Returns each path
    with its ``stored_lines`` and a ``notice`` if the file is missing, unreadable or has no match.
    """
    in_period = period_filter(start, end)
    parsed_keywords = tuple(
        parse_keyword(spark, keyword.lower(), use_patterns) for keyword in keywords
    )
    if not isinstance(paths, DataFrame):
        path_array = pa.array([paths] if isinstance(paths, str) else paths, "string")
        paths = spark.createDataFrame(pa.table({"file_path": path_array}))

    is_csv = F.lower("file_path").endswith(".csv") | F.lit(
        system_type.upper() in CSV_SYSTEMS
    )
    files = (
        describe_files(paths, log_root)
        .withColumns({"system_type": F.lit(system_type), "is_csv": is_csv})
        .withColumn("id", session_id())
    )
    logs = files.where(F.col("size").isNotNull())
    lines, unreadable = extract_matched_lines(
        logs, [System(system_type, log_root, parsed_keywords)], errors
    )

    oldest = logs.agg(F.min("modified_at")).first()[0] or datetime.max
    with exclusive(spark, results_path):
        now = datetime.now(UTC)
        line_counts = append_missing_lines(
            lines.where(in_period), logs, oldest, results_path, now
        )

    notice = (
        F.when(F.col("size").isNull(), "missing_file")
        .when(F.col("unreadable"), "unreadable_file")
        .when(F.col("stored_lines").isNull(), "no_match")
    )
    return (
        files.join(line_counts, "id", "left")
        .join(unreadable, "id", "left")
        .select(
            "file_path",
            F.zeroifnull("stored_lines").alias("stored_lines"),
            notice.alias("notice"),
        )
    )
