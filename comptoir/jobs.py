"""Registry of the jobs that run on a directory of tables, and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from comptoir import domain, streaming
from comptoir.plans import (
    customers,
    devices,
    loading,
    messages,
    models,
    products,
    quality,
    sales,
    sampling,
    sketches,
    stock,
    upkeep,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    loading,
    messages,
    streaming,
    upkeep,
    quality,
    sales,
    customers,
    products,
    stock,
    devices,
    sampling,
    sketches,
    models,
)
JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the domain views that a query transitively depends on, in topological order."""
    views = {}
    for path in sorted(Path(domain.__file__).parent.glob("*.sql")):
        if re.search(rf"\b(FROM|JOIN) {path.stem}\b", sql):
            view_sql = path.read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(view_sql) | {path.stem: view_sql}
    return views


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to a job with default settings, if one exists."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    sql = path.read_text(encoding="utf-8")
    ctes = ", ".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
