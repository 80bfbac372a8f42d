"""Pure-Python reference implementation of the session audit."""

import json
import re
from datetime import timedelta
from functools import cached_property

from tests.support.scan_model import DATE_PATTERN, parse_timestamp
from tests.support.tables import group_rows

# Deliberately duplicated from the library so that tests catch changes to its audit patterns.
ERROR_PATTERN = (
    r"\b(error|fatal|fail(ed|ure)?|exception|traceback|rollback|abort|terminated"
    r"|nullpointerexception|unhandled|segmentation fault)\b"
    r"|\bexit code\s*[:=]?\s*\d+\b|\btask .* failed\b|\bconnection.*(refused|timed out)\b"
)
BENIGN_PATTERN = (
    r"\bdone\..*?(pass|warn|error|skip|no-op|total)\s*=|\b(pass|success|ok)\s*\d*\b"
    r"|\berror\s*=\s*0\b|\bcompleted successfully\b"
)
FAILURE_PATTERN = "session run completed with failure|session failed|aborted|terminated"
SUCCESS_PATTERN = "session run completed successfully|session completed"
RECORD_SYSTEMS = ("CDGC", "EXCEL", "CSV")
STATISTICS = ("output", "affected", "applied", "rejected")


def text_of(row):
    return (row["matching_line"] or "").strip()


def row_matches(pattern, row):
    return re.search(pattern, text_of(row).lower()) is not None


def is_error(row):
    return row_matches(ERROR_PATTERN, row) and not row_matches(BENIGN_PATTERN, row)


def extract_captures(patterns, text):
    """Return the trimmed first capture group of each matching pattern."""
    return [
        (match[1] or "").strip()
        for pattern in patterns
        if (match := re.search(pattern, text))
    ]


def parse_json_object(row):
    try:
        value = json.loads(text_of(row))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def distinct(rows):
    return list({tuple(row.items()): row for row in rows}.values())


def build_sessions(stored_lines):
    return [Session(rows) for rows in group_rows(stored_lines, "id").values()]


def audit_records(stored_lines):
    return [
        session.record
        for session in build_sessions(stored_lines)
        if session.has_content
    ]


def get_earliest_lines(stored_lines):
    newest_first = sorted(
        stored_lines, key=lambda row: row["scan_timestamp"], reverse=True
    )
    return list({(row["id"], row["line_number"]): row for row in newest_first}.values())


def merged_records(existing_records, stored_lines):
    merged = {
        record["logscan_id"]: {**record, "merge_action": "unchanged"}
        for record in existing_records
    }
    for incoming in audit_records(stored_lines):
        existing = merged.get(incoming["logscan_id"])
        if existing is None:
            merged[incoming["logscan_id"]] = {**incoming, "merge_action": "inserted"}
            continue
        for column in incoming.keys() & existing.keys():
            if incoming[column] not in (
                None,
                "",
                "NA",
                "[]",
                "{}",
                0,
                existing[column],
            ):
                existing.update({column: incoming[column], "merge_action": "updated"})
    return list(merged.values())


class Session:
    """The stored log lines for one session ID and the audit fields derived from them."""

    def __init__(self, rows):
        self.rows = sorted(
            rows, key=lambda row: (row["line_number"], row["scan_timestamp"])
        )
        self.id = rows[0]["id"]
        self.has_content = any(map(text_of, rows))
        self.newest_scan = max(row["scan_timestamp"] for row in rows)
        is_structured = (self.rows[0]["system_type"] or "").upper() in RECORD_SYSTEMS
        self.flat_rows = [] if is_structured else self.rows
        self.records = [
            _to_typed_record(row)
            for row in self.rows
            if is_structured and parse_json_object(row) is not None
        ]

    @cached_property
    def errors(self):
        def strip_log_prefix(text):
            without_date = re.sub(r"^\[?\d{4}-\d{2}-\d{2}\]?\s*", "", text)
            return re.sub(
                r"^\s*\w+\s+\[[^\]]+\]\s+\S+(\s+-)?", "", without_date
            ).strip()

        flat_errors = [
            (strip_log_prefix(text_of(row)), row)
            for row in self.flat_rows
            if is_error(row)
        ]
        return _first_line_numbers(
            flat_errors + self._messages("is_error", "Unknown error")
        )

    @cached_property
    def warnings(self):
        patterns = [
            r"(?i)<warning>\s*:\s*(.*)",
            r"(?i)\[warning\]:\s*(.*)",
            r"(?i)warning\s*[:\-]?\s*(.*)",
        ]
        flat_warnings = [
            (message, row)
            for row in self.flat_rows
            if row_matches("warning", row)
            for message in extract_captures(
                patterns, re.sub(r"\x1B\[[0-?]*[ -/]*[@-~]", "", text_of(row))
            )[:1]
        ]
        return _first_line_numbers(
            flat_warnings + self._messages("is_warning", "warning")
        )

    def tables(self, side):
        names = self._captured(
            rf"importing {side} definition:\s*([^\s.]+)", rf"{side}:\s*(.*)"
        )
        return {
            name.strip(" .").upper().partition("_OPT_")[0].lower() for name in names
        }

    @cached_property
    def statistics(self):
        """Parse row-count lines, forward-filling the side (source or target) and table name."""
        stats_rows = []
        for index, row in enumerate(self.flat_rows):
            numbers = re.findall(r"\[([0-9]+)\]", text_of(row))
            if len(numbers) < 4 or not row_matches("output rows", row):
                continue
            lookback_rows = self.flat_rows[index::-1]
            sides = (
                s
                for r in lookback_rows
                for s in ("source", "target")
                if row_matches(f"{s} load summary", r)
            )
            tables = (
                t
                for r in lookback_rows
                for t in extract_captures([r"(?i)table:\s*\[(.*?)\]"], text_of(r))
            )
            counts = {
                f"{name}_rows": _bigint_or_none(int(n))
                for name, n in zip(STATISTICS, numbers)
            }
            context = {"side": next(sides, None), "table_name": next(tables, None)}
            if all(context.values()):
                stats_rows.append({**row, "logscan_id": self.id, **context, **counts})
        return stats_rows

    @cached_property
    def record(self):
        return {
            "logscan_id": self.id,
            "file_name": self.rows[0]["file_name"],
            "system_type": self.rows[0]["system_type"],
            "source_name": json.dumps(sorted(self.tables("source"))),
            "target_name": json.dumps(sorted(self.tables("target"))),
            "warnings": json.dumps(sorted(self.warnings)) if self.warnings else None,
            "error_message": json.dumps(sorted(self.errors)) if self.errors else "NA",
            **self._identity(),
            **self._times(),
            **self._status(),
            **self._counts("source", "output"),
            **self._counts("target", "applied"),
        }

    def _captured(self, *patterns):
        return [
            value
            for row in self.flat_rows
            for value in extract_captures(patterns, text_of(row).lower())
        ]

    def _messages(self, flag, default):
        return [
            (default if r["message"] is None else r["message"], r)
            for r in self.records
            if r[flag]
        ]

    def _identity(self):
        tasks = self._captured(
            r"task name\s*[:,]\s*(.*)", r"starting ingestion job\s*[:,]\s*(.*)"
        )
        users = self._captured(r"(?:user:|started by:)\s*(.*)")
        candidates = {
            "task_run_id": self._captured(r"run id\s*:\s*(\d+)"),
            "task_name": tasks + [record["service_name"] for record in self.records],
            "username": users + [record["user_id"] for record in self.records],
        }
        first_values = {
            name: next(filter(None, values), "NA")
            for name, values in candidates.items()
        }
        return {
            name: None if value == "NA" else value
            for name, value in first_values.items()
        }

    def _times(self):
        raw_timestamps = [row["line_timestamp"] for row in self.rows] + [
            r["record_ts"] for r in self.records
        ]
        timestamps = sorted(filter(None, raw_timestamps)) or [None]
        duration = timestamps[0] and timedelta(
            seconds=(timestamps[-1] - timestamps[0]) // timedelta(seconds=1)
        )
        return {
            "session_start_ts": timestamps[0],
            "session_end_ts": timestamps[-1],
            "total_duration": timestamps[0] and str(duration),
        }

    def _status(self):
        status_rules = [
            (
                "failure_marker",
                3,
                "Failed",
                any(row_matches(FAILURE_PATTERN, row) for row in self.flat_rows),
            ),
            (
                "success_marker",
                1,
                "Success",
                any(row_matches(SUCCESS_PATTERN, row) for row in self.flat_rows),
            ),
            ("errors", 3, "Failed", self.errors),
            ("default", 1, "Success", True),
        ]
        matched_rule = next(rule for rule in status_rules if rule[-1])
        return dict(zip(("decided_by", "run_status_code", "run_status"), matched_rule))

    def _counts(self, side, success_metric):
        lines = [line for line in self.statistics if line["side"] == side]
        detail = {
            line["table_name"]: {n: line[f"{n}_rows"] for n in STATISTICS}
            for line in lines
        }
        return {
            f"{side}_success_rowcnt": _bigint_or_none(
                sum(line[f"{success_metric}_rows"] or 0 for line in lines)
            ),
            f"{side}_error_rowcnt": _bigint_or_none(
                sum(line["rejected_rows"] or 0 for line in lines)
            ),
            f"{side}_row_detail": json.dumps(detail),
        }


def _bigint_or_none(value):
    return value if value < 2**63 else None


def _first_line_numbers(messages):
    return {message: row["line_number"] for message, row in reversed(messages)}


def _to_typed_record(row):
    fields = {
        name: value if isinstance(value, str) else json.dumps(value, separators=",:")
        for name, value in parse_json_object(row).items()
        if value is not None
    }
    level = fields.get("level", "").upper()
    timestamp_text = fields.get("timestamp", "")[:23]
    timestamp_match = re.fullmatch(
        DATE_PATTERN + r"T\d\d:\d\d:\d\d\.\d+", timestamp_text
    )
    return {
        "logscan_id": row["id"],
        "line_number": row["line_number"],
        "scan_timestamp": row["scan_timestamp"],
        "service_name": fields.get("serviceName"),
        "user_id": (
            None
            if fields.get("userId", "").lower() in ("", "null")
            else fields["userId"]
        ),
        "message": fields.get("message"),
        "record_ts": timestamp_match
        and parse_timestamp(timestamp_text, "%Y-%m-%dT%H:%M:%S.%f"),
        "is_error": re.search("ERROR|EXCEPTION|FAIL", level) is not None,
        "is_warning": "WARN" in level,
    }
