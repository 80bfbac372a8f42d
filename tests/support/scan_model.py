"""Pure-Python reference implementation of log scans, using the standard ``csv`` and ``json``."""

import csv
import io
import json
import re
import warnings
from datetime import datetime
from functools import cache

csv.field_size_limit(1 << 30)

EPOCH = datetime(1970, 1, 1)
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_timestamp(text, fmt):
    try:
        return datetime.strptime(text or "", fmt)
    except ValueError:
        return None


def first_match(pattern, text):
    return next((match[0] for match in re.finditer(pattern, text)), None)


def split_lines(text):
    return [line.removesuffix("\n") for line in io.StringIO(text or "", newline=None)]


def records_of(text):
    return list(csv.reader(io.StringIO(text or "", newline=None)))


def parse_keywords(system):
    return [keyword.strip().lower() for keyword in system["key_words"].split(",")]


@cache
def compiled(keyword):
    try:
        with warnings.catch_warnings(action="ignore"):
            return re.compile(keyword)
    except re.error:
        return None


def hits(keyword, line):
    return keyword in line or bool(compiled(keyword) and compiled(keyword).search(line))


def has_log_extension(path):
    return re.search(r"\.(log|txt|csv|json|xml)\Z", path) is not None


def is_csv(log):
    return log["system_type"].upper() in ("CDGC", "EXCEL") or log["file_path"].endswith(
        ".csv"
    )


def join_files_to_systems(config, files):
    """Inner join files to system configs on the file's parent directory."""
    return [
        {**system, **file}
        for system in config
        for file in files
        if file["file_path"].rpartition("/")[0] == system["log_file_path"]
    ]


def select_logs(config, files):
    return [
        row
        for row in join_files_to_systems(config, files)
        if has_log_extension(row["file_path"])
    ]


def watermarks_to_dict(watermark_rows):
    return {row["system_type"]: row["last_run"] for row in watermark_rows}


def since(watermarks, log):
    return (
        parse_timestamp(watermarks.get(log["system_type"]), "%Y-%m-%d %H:%M:%S")
        or EPOCH
    )


def select_new_logs(config, files, watermarks):
    return [
        log
        for log in select_logs(config, files)
        if log["modified_at"] > since(watermarks, log)
    ]


def advance_watermarks(watermarks, scanned_logs):
    oldest_first = sorted(scanned_logs, key=lambda log: log["modified_at"])
    return watermarks | {
        log["system_type"]: f"{log['modified_at']:%F %T}" for log in oldest_first
    }


def reassemble_blocks(blocks):
    text_by_path = {}
    for block in sorted(blocks, key=lambda block: block["block_no"]):
        text_by_path[block["file_path"]] = (
            text_by_path.get(block["file_path"], "") + block["block_text"]
        )
    return [
        {"file_path": path, "file_text": text, "modified_at": None}
        for path, text in text_by_path.items()
    ]


def searchable_lines(text):
    numbered_lines = enumerate(split_lines(text), 1)
    return [
        (line_number, line.lower())
        for line_number, line in numbered_lines
        if line[:4] != "===="
    ]


def extract_matched_lines(scanned_logs):
    return [
        {
            "system_type": log["system_type"],
            "file_name": log["file_path"],
            "modified_at": log["modified_at"],
            "line_number": line_number,
            "line_timestamp": timestamp,
            "matching_line": line,
        }
        for log in scanned_logs
        for line_number, timestamp, line in (
            _scan_csv_lines(log) if is_csv(log) else _scan_flat_lines(log)
        )
    ]


def extract_timestamp(line, fallback):
    formats = [
        ("iso", f"{DATE_PATTERN} {TIME_PATTERN}", "%Y-%m-%d %H:%M:%S.%f"),
        (
            "day_month",
            f"[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}} {TIME_PATTERN}",
            "%d-%b-%Y %H:%M:%S.%f",
        ),
        ("iso_z", f"{DATE_PATTERN}T{TIME_PATTERN}.?", "%Y-%m-%dT%H:%M:%S.%fZ"),
        (
            "day_month",
            f"[0-9]{{2}}-[a-z]{{3}}-[0-9]{{4}} {TIME_PATTERN}",
            "%d-%b-%Y %H:%M:%S.%f",
        ),
    ]
    candidates = [
        (parse_timestamp(first_match(pattern, line), fmt), name)
        for name, pattern, fmt in formats
    ]
    return next(
        (candidate for candidate in candidates if candidate[0]), (fallback, "fallback")
    )


def _scan_flat_lines(log):
    return [
        (
            line_number,
            parse_timestamp(
                first_match(f"{DATE_PATTERN} {TIME_PATTERN}", line),
                "%Y-%m-%d %H:%M:%S.%f",
            ),
            line.strip(),
        )
        for line_number, line in searchable_lines(log["file_text"])
        if any(hits(keyword, line) for keyword in parse_keywords(log))
    ]


def _scan_csv_lines(log):
    header, *records = records_of(log["file_text"]) or [[]]
    return [
        (
            record_number,
            _parse_cells_timestamp(cells),
            json.dumps(dict(zip(header, cells))),
        )
        for record_number, cells in enumerate(records, 1)
        if len(cells) == len(header) > 0
    ]


def _parse_cells_timestamp(cells):
    date_cells = [
        cell for cell in map(str.strip, cells) if re.match(DATE_PATTERN, cell)
    ]
    if not date_cells or date_cells[0][10:11] not in "T ":
        return None
    try:
        return datetime.fromisoformat(date_cells[0]).replace(tzinfo=None)
    except ValueError:
        return None
