"""Registry of named queries: functions that build a DataFrame from a directory of input tables."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "streaming", "models")
_PACKAGE_ROOT = Path(__file__).parent
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register ``function(spark, data_dir)`` as a CLI query under its function name."""
    _queries[function.__name__] = function
    return function


def get_all_queries() -> dict[str, Query]:
    """Import the query modules and return all registered queries, keyed by name."""
    for package_name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def get_description(function: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has none.

    Reference SQL lives in the ``sql`` directory next to the query's code. It defines the expected
    result for the tests and is not written to scale. A ``$other`` placeholder expands to the
    reference SQL with that name.
    """
    for package in _PACKAGES:
        path = _PACKAGE_ROOT / package / "sql" / f"{name}.sql"
        if path.exists():
            sql = path.read_text(encoding="utf-8")
            return re.sub(
                r"\$([a-z_]+)", lambda match: f"(\n{get_reference_sql(match[1])})", sql
            )
    return None
