"""The jobs that run on a dataset folder, by name, and the SQL that states what they return."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from runledger.plans import (
    audit,
    audit_loader,
    audit_upkeep,
    error_reports,
    forecasts,
    lineage,
    log_mining,
    results_upkeep,
    run_reports,
    scan,
    scan_reports,
)
from runledger.streaming import ingest, monitors

MODULES = (
    scan,
    scan_reports,
    audit,
    audit_loader,
    audit_upkeep,
    results_upkeep,
    run_reports,
    error_reports,
    lineage,
    forecasts,
    log_mining,
    ingest,
    monitors,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    if "data_dir" in inspect.signature(function).parameters
}


def load_duckdb_sql(query: Callable, name: str | None = None) -> str | None:
    """The DuckDB statement in ``sql/<name>.sql`` beside the query's module, if there is one.

    The name is by default the query's own. A file may start with ``-- uses: a, b`` to read the
    results of ``a.sql`` and ``b.sql``.
    """

    def with_uses(path: Path) -> dict[str, str]:
        text = path.read_text(encoding="utf-8")
        uses = re.match(r"-- uses: (.*)", text)
        texts = {}
        for used in uses[1].split(", ") if uses else ():
            texts |= with_uses(path.with_stem(used))
        return texts | {path.stem: text}

    path = Path(inspect.getfile(query)).parent / "sql" / f"{name or query.__name__}.sql"
    if not path.exists():
        return None
    parts = ",\n".join(
        f"{part} AS (\n{text})" for part, text in with_uses(path).items()
    )
    return f"WITH {parts}\nSELECT * FROM {path.stem}"
