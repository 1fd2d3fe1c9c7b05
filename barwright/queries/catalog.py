"""Look up built-in queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from barwright.queries import (
    correlations,
    layers,
    learning,
    performance,
    reports,
    streams,
    technical,
    trades,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    layers,
    reports,
    technical,
    performance,
    correlations,
    trades,
    streams,
    learning,
)

_SQL_DIR = resources.files(__package__) / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL over the input tables for query ``name``, or None."""
    return (
        with_shared_relations(_read_sql_file(name))
        if (_SQL_DIR / f"{name}.sql").is_file()
        else None
    )


def with_shared_relations(sql: str) -> str:
    """Prepend the relations in ``_shared.sql`` to a query and expand its placeholders.

    ``{indicators}`` expands to the gold columns over a relation named ``series``, and
    ``{file_bars}`` to the accepted lines of the CSV exports.
    """
    statement = f"{_read_sql_file('_shared')}\nSELECT * FROM (\n{sql})"
    for placeholder in ("indicators", "file_bars"):
        statement = statement.replace(
            "{" + placeholder + "}", f"(\n{_read_sql_file('_' + placeholder)})"
        )
    return statement


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
