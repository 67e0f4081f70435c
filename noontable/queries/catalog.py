"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from noontable.queries import (
    calories,
    menu_reports,
    menus,
    polls,
    predictions,
    streams,
    vote_reports,
    votes,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    menus,
    calories,
    polls,
    votes,
    menu_reports,
    vote_reports,
    predictions,
    streams,
)
_SQL_DIR = files("noontable.queries") / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Build a single DuckDB statement that reproduces a query's result from the source tables.

    Each SQL file declares its dependencies in a `-- uses:` line. They are included as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", "".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
