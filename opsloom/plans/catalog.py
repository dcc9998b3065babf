"""Look up queries and their reference SQL by name.

Most queries have an adjacent `<name>.sql`, an equivalent DuckDB statement over the landing tables
written for clarity rather than scale. An optional first line, `-- uses: a, b`, declares the
dependencies it reads as tables: other query files, or shared fragments such as `_a.sql`.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    queries = {}
    module_names = [
        module.name for module in walk_packages([str(_PLANS_DIR)], f"{__package__}.")
    ]
    for module in (
        import_module(m) for m in module_names if m.endswith((".queries", ".steps"))
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB statement equivalent to query `name`, or None if there is none."""
    sql_file = next(_PLANS_DIR.glob(f"*/{name}.sql"), None)
    return prepend_sql_dependencies(sql_file.read_text()) if sql_file else None


def prepend_sql_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        uses_match = re.match(r"-- uses: (.+)", text)
        for name in uses_match[1].split(", ") if uses_match else ():
            if name not in dependencies:
                (sql_file,) = [
                    *_PLANS_DIR.glob(f"*/_{name}.sql"),
                    *_PLANS_DIR.glob(f"*/{name}.sql"),
                ]
                collect_dependencies(sql_file.read_text())
                dependencies[name] = sql_file.read_text()

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{text})" for name, text in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql
