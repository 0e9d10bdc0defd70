"""Look up plans and their reference SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from feedloom.plans import (
    analytics,
    batch_jobs,
    enrichment,
    quality,
    records,
    stream_jobs,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (records, enrichment, batch_jobs, stream_jobs, quality, analytics)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_SQL_DIR = files("feedloom.plans") / "sql"


def has_reference_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Return a self-contained DuckDB query over the stored tables that produces the same rows as the plan ``name``.

    Nondeterministic columns, such as processing timestamps, are omitted.
    """
    return prepend_ctes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def prepend_ctes(sql: str) -> str:
    """Prepend a CTE for each file in the ``sql`` directory that the query references as a table, recursively."""
    ctes: dict[str, str] = {}

    def collect_ctes(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query):
            if name not in ctes and has_reference_sql(name):
                body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
                collect_ctes(body)
                ctes[name] = body

    collect_ctes(sql)
    if not ctes:
        return sql
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"
