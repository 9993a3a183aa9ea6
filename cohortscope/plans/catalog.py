"""Discovery of named queries and their reference SQL."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from cohortscope import plans


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.ispkg:
            module = importlib.import_module(
                f"{plans.__name__}.{module_info.name}.queries"
            )
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries


def load_reference_sql() -> dict[str, str]:
    """Load each query's DuckDB statement, if any. The SQL reads views named after the tables.

    A `$name` placeholder expands to the subquery or expression in `shared/name.sql`.
    """
    root = files(plans)

    def expand_placeholders(sql: str) -> str:
        return re.sub(
            r"\$([a-z_]+)", lambda match: f"({load_shared_sql(match[1])})", sql
        )

    def load_shared_sql(name: str) -> str:
        return expand_placeholders(
            (root / "shared" / f"{name}.sql").read_text(encoding="utf-8")
        )

    return {
        file.name.removesuffix(".sql"): expand_placeholders(
            file.read_text(encoding="utf-8")
        )
        for package_dir in root.iterdir()
        if package_dir.is_dir() and package_dir.name != "shared"
        for file in package_dir.iterdir()
        if file.name.endswith(".sql")
    }
