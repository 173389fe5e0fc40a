"""Registry of named queries and their reference SQL, where a SQL equivalent exists.

A named query is a public function that takes (spark, data_dir) in a package's ``queries`` module. Its reference
SQL is ``sql/NAME.sql`` in the same package and runs on DuckDB against the input tables. Tests compare the results.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "star",
    "quality",
    "matching",
    "reports",
    "streaming",
    "sketches",
    "graphs",
    "models",
)

_INCLUDE = re.compile(r"\$\{(\w+)/(\w+)\}")


def discover_queries() -> dict[str, Query]:
    modules = (import_module(f"starmart.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def plain_sql(query: Query) -> str | None:
    """Return the reference SQL for ``query`` as a self-contained statement, or None if it has no SQL file."""
    file = _sql_file(query.__module__.split(".")[1], query.__name__)
    return expand_includes(file.read_text(encoding="utf-8")) if file.is_file() else None


def expand_includes(statement: str) -> str:
    """Recursively replace each ``${package/name}`` placeholder with that file's SQL as a subquery."""
    return _INCLUDE.sub(
        lambda match: f"(\n{expand_includes(_sql_file(*match.groups()).read_text('utf-8'))})",
        statement,
    )


def _sql_file(package: str, name: str) -> Traversable:
    return resources.files(f"starmart.{package}") / "sql" / f"{name}.sql"
