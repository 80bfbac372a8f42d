"""Generate random tables from small value pools so that ties and edge cases are common.

All data is synthetic, including the malformed JSON and corrupted text.
"""

import json
import re
from datetime import datetime, timedelta
from random import Random

SYSTEMS = ["ETL", "etl", "CDGC", "Excel", "csv", "WEB", "", None]

CONFIG = [
    (
        "ETL",
        "Error, run id ,Task Name,table:,output rows,load summary,exit code\\s*\\d+,ERROR",
        "logs/etl",
    ),
    (
        "WEB",
        "^caused by,skipped$,(x)\\1,step [3,*stop*,UNGÜLTIG,a.b,{job},[[\\]]",
        "logs/shared [1]",
    ),
    ("BUILD", "session,warning,\xa0user:,source:", "logs/shared [1]"),
    ("Excel", "page", "logs/sheets"),
    ("CSV", "error,", "logs/exports"),
    ("GONE", "halt", "logs/gone"),
]

WATERMARKS = {
    "ETL": "2024-10-27 00:00:00",
    "WEB": "27/10/2024",
    "BUILD": "2024-10-28 00:00:00",
    "EXCEL": "2030-01-01 00:00:00",
    "CSV": "",
    "OTHER": None,
    "__audit__": " 2024-10-19 00:00:00\n",
}

FIELD_RULES = [
    (None, "run", r"run id\s*:\s*(\d+)", False),
    ("etl", "name", r"task name\s*[:,]\s*(?P<task_name>.*)", False),
    (None, "name", r"user:(.*)", False),
    ("WEB", "name", r"source:(.{,4})", True),
    (None, "table", r"table:\s*\[(\w+)?", True),
]

TIMES = [
    "2024-10-27 00:00:00.000",
    "2024-10-29 00:00:00.001",
    "[2024-10-28 12:30:01.250]",
    "2024-10-06 02:30:00.000",
    "2024-02-30 10:00:00.000",
    "2024-10-28 23:59:60.000",
    "0000-01-01 00:00:00.000",
    "27-Oct-2024 21:20:55.004",
    "31-SEP-2024 21:20:55.004",
    "01-Okt-2024 01:02:03.004",
    "05-may-2024 01:02:03.004",
    "2024-10-28T07:03:40.514Z",
    "2024-10-28T07:03:41.514",
    "2024-10-28T07:03:40.5+02:00",
    "2024-10-28T07:03:40.5",
    "2024-10-28T07:03:40Z",
    "2024-10-28T07:03:40.123456Z",
    "2024-10-29",
    "2024-10-28 night shift",
]

PHRASES = [
    *(
        "ERROR: disk full",
        "error [main] load - disk full",
        "errors found",
        "login ok, then fatal",
    ),
    *(
        "exit code: 0",
        "exit code 7",
        "error = 0",
        "error = 05",
        "Done. PASS=1 ERROR=1",
        "éerror",
    ),
    *(
        "task a\x85b failed",
        "connection to db timed out",
        "Segmentation fault",
        "rollback",
    ),
    *(
        "<Warning> : Slow",
        "<warning> slow",
        "[WARNING]: x",
        "warning",
        "\x1b[33mWarning\x1b[0m: hi",
    ),
    *(
        "\x1b[warning",
        "Run ID : 007",
        "run id: ٤٢",
        "Task Name:",
        "task name, Load A",
        "Task Name: NA",
    ),
    *(
        "starting ingestion job: pull",
        "superuser: Root",
        "started by:",
        "Source: .Src_opt_1. ",
    ),
    *(
        "datasource:",
        "Importing Target Definition: Straße.x",
        "target: 列",
        "xx",
        "a.b",
        "a-b",
    ),
    *(
        "step [3",
        "{job}",
        "skipped",
        "skipped\u2028",
        "Ungültig \U0001f4be",
        'say "hi" \\ \x7f\x01',
    ),
    *(
        "\tat a.B.c(B.java:1)",
        "  at x",
        "Caused by: java.io.IOException ",
        "====",
        "page",
        "",
        "\xa0",
    ),
]
MARKERS = [
    "Session completed",
    "session run completed with failure",
    "job aborted",
    "terminated",
]
LOAD_PHRASES = [
    *(
        "SOURCE LOAD SUMMARY",
        "target load summary",
        "Table: [Orders]",
        'table: [ é" ]',
        "table: []",
    ),
    *("table: [orders]", "table: [open", "output rows [1] [2] [3]"),
    "Output Rows [10], Affected Rows [9], Applied Rows [8], Rejected Rows [1]",
    "[77] output rows [004] [3] [2] [1]",
    "output rows [9223372036854775807] [1] [99999999999999999999] [5000000000]",
]

CSV_PIECES = [
    ",",
    ",",
    ",",
    '"',
    '""',
    "\n",
    "\n",
    "\r\n",
    "\r",
    "a",
    "b",
    " ",
    "é\U0001f4be",
    "\\",
    "\t\x7f",
]
HEADERS = [
    "timestamp,level,message",
    "\ufefflevel,userId",
    "a,b,a",
    '"x\ny",serviceName',
    "one",
    "",
]

TABLE_NAMES = ["a", "b", "c", "d", "e", "B", "é", "\uff5e", "\U0001f4be", "", "x; y"]
MESSAGES = [
    *(
        "10:00:00.123] Disk 7 full",
        "disk 42 full",
        "10:00:00.123",
        "",
        ' lead, "quote" \\ trail ',
    ),
    *(
        "line\r\nends\rof\nall kinds",
        "no route to host a from node b today",
        "\\",
        "\x00#nul",
        '""',
    ),
    *(
        "no route to host a from node b",
        "no route to host c from node b today",
        "\u2003",
        "\ufeffÜ 列",
    ),
]
EDGE_CASE_JSON = [
    "NA",
    "",
    "{}",
    '"a"',
    '["a"] x',
    '["a"',
    '[1, null, ["b"], {"c": "d"}, "e"]',
    "null",
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate a complete dataset as a mapping of table name to rows."""
    rng = Random(seed)
    files = [_random_log_file(rng, f"f{i % 90}") for i in range(160)]
    updates = [_random_log_file(rng, f"f{i}") for i in range(80, 110)]
    updates += [
        {**file, "modified_at": _random_file_time(rng)}
        for file in rng.sample(files, 15)
    ]
    updates += [
        {**file, "file_text": _random_flat_text(rng)} for file in rng.sample(files, 15)
    ]
    config_columns = ("system_type", "key_words", "log_file_path")
    rule_columns = ("rule_id", "system_type", "field_name", "field_regex", "keep_all")
    return {
        "scan_config": [dict(zip(config_columns, entry)) for entry in CONFIG],
        "run_watermarks": [
            {"system_type": system, "last_run": last_run}
            for system, last_run in WATERMARKS.items()
        ],
        "field_mappings": [
            dict(zip(rule_columns, (n, *rule))) for n, rule in enumerate(FIELD_RULES)
        ],
        "log_files": list({file["file_path"]: file for file in files}.values()),
        "log_file_updates": list(
            {file["file_path"]: file for file in updates}.values()
        ),
        "log_blocks": [block for i in range(24) for block in _random_blocks(rng, i)],
        "processed_logfiles": [
            {"file_name": f"f{rng.randrange(60)}.log"} for _ in range(40)
        ],
        "logscan_results": _random_stored_lines(rng),
        "audit_records": [_random_audit_record(rng, i) for i in range(500)],
    }


def split_into_blocks(rng: Random, path: str, text: str) -> list[dict]:
    """Split text at random line boundaries into shuffled blocks with non-contiguous numbers."""
    blocks = []
    for line in re.findall(r"[^\r\n]*(?:\r\n?|\n|\Z)", text):
        if blocks and rng.random() < 0.5:
            blocks[-1]["block_text"] += line
        else:
            block_no = (
                blocks[-1]["block_no"] + rng.choice([1, 1, 700]) if blocks else -3
            )
            blocks.append({"file_path": path, "block_no": block_no, "block_text": line})
    return rng.sample(blocks, len(blocks))


def random_csv_text(rng: Random, num_pieces: int = 40) -> str:
    """Generate a CSV header and two records, then random commas, quotes, newlines and values."""
    body = [
        rng.choice(TIMES if rng.random() < 0.1 else CSV_PIECES)
        for _ in range(num_pieces)
    ]
    records = [
        f"{rng.choice(TIMES)},{rng.choice(['ERROR', 'warn'])}\n" for _ in range(2)
    ]
    return rng.choice(HEADERS) + "\n" + "".join(records + body)


def _random_flat_line(rng: Random, phrases: list[str] = PHRASES) -> str:
    parts = rng.sample(TIMES, rng.choice([0, 0, 1, 2]))
    parts += rng.sample(phrases, rng.choice([1, 1, 2]))
    return " ".join(parts) + rng.choice(["", "", " ", "\u3000"])


def _random_flat_text(rng: Random, max_lines: int = 14) -> str:
    phrase_pools = [PHRASES, PHRASES, PHRASES[-7:], LOAD_PHRASES + MARKERS]
    lines = [
        _random_flat_line(rng, rng.choice(phrase_pools))
        + rng.choice(["\n", "\n", "\r\n", "\r"])
        for _ in range(rng.randrange(max_lines))
    ]
    return "".join(lines) + rng.choice(["", "last error"])


def _random_file_time(rng: Random) -> datetime:
    offset = timedelta(days=rng.randrange(4), microseconds=rng.choice([0, 1, 999_999]))
    return datetime(2024, 10, 26) + offset


def _random_log_file(rng: Random, name: str) -> dict:
    folder = rng.choice(
        [folder for *_, folder in CONFIG[:5]] + ["logs/etl/old", "logs/etl_2"]
    )
    suffix = rng.choice(
        [".log", ".log", ".log", ".txt", ".csv", ".csv", " ü.json", ".CSV", ""]
    )
    text = (
        random_csv_text(rng)
        if suffix == ".csv" or "sheets" in folder
        else _random_flat_text(rng)
    )
    return {
        "file_path": f"{folder}/{rng.choice(['', '', '', '_', '.'])}{name}{suffix}",
        "modified_at": _random_file_time(rng),
        "file_text": rng.choices([text, None, "", "\n"], [20, 1, 1, 1])[0],
    }


def _random_blocks(rng: Random, file_index: int) -> list[dict]:
    folder = CONFIG[file_index // 2 % 3][2]
    if file_index % 2:
        return split_into_blocks(
            rng, f"{folder}/big{file_index}.csv", random_csv_text(rng, 150)
        )
    return split_into_blocks(
        rng, f"{folder}/big{file_index}.log", _random_flat_text(rng, 60)
    )


def _random_json_line(rng: Random) -> str:
    value_pools = {
        "level": ["INFO", "Error", "WARN", "FATAL", "warn-failure", None, 3, ["error"]],
        "message": [*MESSAGES, None, 5, True],
        "serviceName": ["", "NA", "Sync", " pad ", None],
        "userId": ["", "NULL", "NA", "Amy", 17, None],
        "timestamp": [*TIMES, None],
        "Level": ["ERROR"],
    }
    fields = {
        name: rng.choice(pool)
        for name, pool in value_pools.items()
        if rng.random() < 0.7
    }
    line = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    malformed_lines = [
        line[:-3],
        f"{line} x",
        f"{line} {{}}",
        f'{line}, "x": {{}}',
        f"[{line}]",
        f"{line},{line}",
    ]
    return rng.choice(
        [line] * 12 + [f"\xa0{line}\t", line.replace('"', "'"), *malformed_lines]
    )


def _random_stored_lines(rng: Random) -> list[dict]:
    rows = []
    for session_index in range(190):
        system = rng.choice(SYSTEMS)
        scanned_at = datetime(2024, 10, 18) + timedelta(
            days=rng.choice([0, 1, 1.5, 1.5, 2, 3])
        )
        kind = rng.choices(["flat", "load", "json", "blank"], [5, 4, 4, 1])[0]
        line_numbers = [*range(1, 12), 16_383, 16_384, 50_000, 2**40]
        for line_number in rng.sample(line_numbers, rng.choice([1, 2, 6, 15])):
            for delay in rng.sample([0, 0.5, 3600, 86_400], rng.choice([1, 1, 1, 2])):
                logged_at = datetime(2024, 10, 6, 1, 50) + timedelta(
                    minutes=5 * rng.randrange(8)
                )
                row = {
                    "id": f"{session_index % 10}s{session_index}",
                    "file_name": f"logs/{session_index % 40}.log",
                    "line_number": line_number,
                    "line_timestamp": rng.choice(
                        [None, logged_at, logged_at + timedelta.resolution, scanned_at]
                    ),
                    "matching_line": _random_stored_text(rng, kind),
                    "system_type": (
                        system if rng.random() < 0.8 else rng.choice(SYSTEMS)
                    ),
                    "scan_timestamp": scanned_at
                    + timedelta(seconds=delay if session_index % 3 else delay / 1e5),
                }
                rows += [row] * rng.choice([1, 1, 1, 3])
    rescanned_rows = [
        {**row, "id": row["id"] + "again"} for row in rows if row["id"].startswith("4")
    ]
    return rng.sample(rows + rescanned_rows, len(rows + rescanned_rows))


def _random_stored_text(rng: Random, kind: str) -> str | None:
    if kind == "blank" or rng.random() < 0.05:
        return rng.choice([None, "", " \t", "\u2028\xa0"])
    if rng.random() < 0.04:
        return rng.choice(MARKERS)
    if kind == "json":
        return _random_json_line(rng)
    return _random_flat_line(
        rng, LOAD_PHRASES if kind == "load" else [*PHRASES, "user: a\nb"]
    )


def _random_json_list(rng: Random, pool: list[str]) -> str:
    if rng.random() < 0.1:
        return rng.choice(EDGE_CASE_JSON)
    return json.dumps(rng.choices(pool, k=rng.randrange(4)))


def _row_detail(rng: Random) -> str:
    row_count_pool = [
        {"output": 5, "applied": 4, "rejected": 1},
        {"output": None, "applied": 2**40},
        {},
        7,
    ]
    detail = {
        name: rng.choice(row_count_pool)
        for name in rng.sample(TABLE_NAMES, rng.randrange(3))
    }
    return rng.choice(EDGE_CASE_JSON) if rng.random() < 0.1 else json.dumps(detail)


def _random_audit_record(rng: Random, index: int) -> dict:
    run_date = datetime(2024, 10, rng.choice([1, 5, 6, 6, 7, 13]))
    start = run_date + timedelta(
        minutes=30 * rng.randrange(10), microseconds=rng.choice([0, 0, 700_000])
    )
    end = start + timedelta(
        seconds=rng.choice([-1.5, 0, 0.5, 60, 100, 1800, 1800, 3600, 86_400])
    )
    failed = rng.random() < 0.4
    record = {
        "logscan_id": f"{index % 10}s{index}" if index % 4 == 0 else f"run{index}",
        "file_name": f"logs/{rng.randrange(60)}.log",
        "system_type": rng.choice(SYSTEMS),
        "source_name": _random_json_list(rng, TABLE_NAMES),
        "target_name": _random_json_list(rng, TABLE_NAMES),
        "username": rng.choice(["Amy", "amy", "", None, ' Bo,"b" ']),
        "task_name": rng.choice(
            ["hot", "hot", "hot", "Hot", "", None, f"rare{index % 12}"]
        ),
        "warnings": rng.choice([None, '["w"]']),
        "session_start_ts": rng.choices([start, None], [15, 1])[0],
        "session_end_ts": rng.choices([end, None], [15, 1])[0],
        "source_row_detail": _row_detail(rng),
        "target_row_detail": _row_detail(rng),
        "error_message": _random_json_list(
            rng, MESSAGES if run_date.day > 6 else MESSAGES[:9]
        ),
        "run_status_code": 3 if failed else 1,
        "run_status": "Failed" if failed else "Success",
        "lastupdated": datetime(2024, 10, rng.choice([7, 19, 20])),
    }
    for prefix in ("source_success", "source_error", "target_success", "target_error"):
        record[f"{prefix}_rowcnt"] = rng.choice([0, 0, 0, 1, 2, 2**40])
    if index % 5 == 0:
        # Add a sparse region to the lineage graph: chains with a few cycles and self-loops.
        source_index = rng.randrange(90)
        record["source_name"] = json.dumps([f"t{source_index}"])
        record["target_name"] = json.dumps(
            [f"t{source_index + rng.choice([1, 1, 1, 2, 0, -1, -2])}"]
        )
    return record
