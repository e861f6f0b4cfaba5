"""Job discovery and loading of the reference SQL that defines each job's expected output."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_ROOT = Path(__file__).parent
_JOB_PACKAGES = ("plans", "streaming", "models")
_USES_DIRECTIVE = "-- uses:"


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in ``jobs`` modules that take ``spark`` and ``source`` first."""
    jobs_by_name = {}
    module_names = [
        module.name
        for package in _JOB_PACKAGES
        for module in pkgutil.walk_packages(
            [str(_ROOT / package)], f"{__package__}.{package}."
        )
    ]
    for module in (
        import_module(name) for name in module_names if name.endswith(".jobs")
    ):
        for name, job in vars(module).items():
            is_candidate = (
                inspect.isfunction(job)
                and job.__module__ == module.__name__
                and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(job).parameters)[:2] == [
                "spark",
                "source",
            ]:
                jobs_by_name[name] = job
    return jobs_by_name


def list_statement_names() -> set[str]:
    return {
        path.stem
        for package in _JOB_PACKAGES
        for path in (_ROOT / package).rglob("*.sql")
    }


def load_statement(name: str) -> str:
    """Load the DuckDB statement in ``NAME.sql``, which queries views named after the input tables.

    The SQL is written for clarity rather than scale, as an independent check on the Spark job.
    """
    (path,) = _ROOT.rglob(f"{name}.sql")
    return inline_dependencies(path.read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Inline the statements listed in the ``-- uses:`` directive as common table expressions."""
    deps = [
        dep
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
        for dep in line.removeprefix(_USES_DIRECTIVE).split()
    ]
    if not deps:
        return sql
    ctes = ",\n".join(f"{dep} AS (\n{load_statement(dep)}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
