"""Registry of the library's queries and their reference SQL.

A query is a public function taking ``(spark, data_dir)`` in a package's ``queries`` module. Its
optional reference SQL is stored in that package as ``sql/<name>.sql``. The SQL targets DuckDB views
named after the input tables; it documents the expected result and serves as the test oracle.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "reports", "pricing", "estimators", "streaming")


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"farehouse.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_sql() -> dict[str, str]:
    """Return a self-contained statement for each query that has reference SQL."""
    statements = {}
    for package in PACKAGES:
        statements |= _load_sql_statements(f"farehouse.{package}")
    views = _load_sql_statements("farehouse") | statements
    return {
        name: _prepend_view_dependencies(statement, views)
        for name, statement in statements.items()
    }


def _load_sql_statements(package: str) -> dict[str, str]:
    sql_dir = resources.files(package) / "sql"
    files = (
        sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if sql_dir.is_dir()
        else []
    )
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}


def _prepend_view_dependencies(statement: str, views: dict[str, str]) -> str:
    """Prepend the statement's direct and transitive view dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def visit(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in views and name not in ctes:
                visit(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    visit(statement)
    definitions = ",\n".join(ctes.values())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})" if ctes else statement
