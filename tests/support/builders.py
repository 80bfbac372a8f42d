"""Helpers for building rows, writing files and injecting faults in individual tests."""

import json
import os
import uuid
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from runledger.sources import tables
from runledger.sources.storage import Table, ensure_checkpoint_dir

START = datetime(2024, 10, 1)


def make_result_row(session_id, line_no, text, scanned_at=START, **overrides):
    """Build a row for the results table."""
    session_fields = {
        "id": session_id,
        "file_name": f"logs/{session_id}.log",
        "system_type": "ETL",
    }
    line_fields = {
        "line_number": line_no,
        "line_timestamp": None,
        "scan_timestamp": scanned_at,
    }
    return {**session_fields, **line_fields, "matching_line": text, **overrides}


def make_audit_row(
    name,
    start=START,
    seconds=60,
    failed=False,
    reads=(),
    writes=(),
    errors=(),
    **overrides,
):
    """Build a row for the audit table."""
    return {
        "logscan_id": name,
        "file_name": f"logs/{name}.log",
        "source_name": json.dumps(list(reads)),
        "target_name": json.dumps(list(writes)),
        "session_start_ts": start,
        "session_end_ts": start and start + timedelta(seconds=seconds),
        "error_message": json.dumps(list(errors)) if errors else "NA",
        "run_status_code": 3 if failed else 1,
        "run_status": "Failed" if failed else "Success",
        "lastupdated": START,
        **overrides,
    }


def write_log(
    root: Path, path: str, content: str | bytes, modified_at: datetime = START
) -> None:
    """Write a log file with the given modification time."""
    target = root / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(content.encode() if isinstance(content, str) else content)
    mtime_ns = (modified_at - datetime(1970, 1, 1)) // timedelta.resolution * 1000
    os.utime(target, ns=(mtime_ns, mtime_ns))


def write_config(path: Path, systems: list[dict]) -> str:
    """Write config table rows to a JSON config file and return its path."""
    entries = [
        {name.upper(): value for name, value in system.items()} for system in systems
    ]
    path.write_text(json.dumps(entries, indent=2))
    return str(path)


def fail_on_write(path_substring: str, after_writing: bool = False):
    """Return a patch that raises InterruptedError on Parquet writes to matching paths."""
    original_write = DataFrameWriter.parquet

    def write_or_raise(writer, path, *args, **kwargs):
        if after_writing or path_substring not in path:
            original_write(writer, path, *args, **kwargs)
        if path_substring in path:
            raise InterruptedError

    return mock.patch.object(DataFrameWriter, "parquet", write_or_raise)


def fail_on_alter_table(call_number: int):
    """Return a patch that raises InterruptedError instead of running the nth ALTER TABLE."""
    original_alter = tables._alter
    call_counter = count(1)

    def alter_or_raise(*args, **kwargs):
        if next(call_counter) == call_number:
            raise InterruptedError
        original_alter(*args, **kwargs)

    return mock.patch.object(tables, "_alter", alter_or_raise)


def new_name(purpose: str) -> Table:
    """Return a unique table name so that tests do not collide."""
    return Table(f"{purpose}_{uuid.uuid4().hex}")


def corrupt_parquet_rows(file: Path) -> None:
    """Corrupt a Parquet file's data pages, preserving its statistics, Bloom filters and mtime."""
    content = bytearray(file.read_bytes())
    file_stat = file.stat()
    metadata = pq.read_metadata(file)
    for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
        for column in map(row_group.column, range(row_group.num_columns)):
            start = column.data_page_offset
            end = (
                column.dictionary_page_offset or start
            ) + column.total_compressed_size
            content[start:end] = b"\xff" * (end - start)
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def snapshot_storage(spark, *folders: Path) -> dict[Path, int | None]:
    """Map paths under ``folders``, the warehouse and the checkpoint dir to mtimes (None for dirs)."""
    shared_uris = ensure_checkpoint_dir(spark), spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    return {
        path: path.stat().st_mtime_ns if path.is_file() else None
        for folder in [*folders, *(Path(urlparse(uri).path) for uri in shared_uris)]
        for path in folder.rglob("*")
    }
