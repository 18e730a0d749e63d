"""Look up the predefined queries by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "jobs",
    "ingestion",
    "staging",
    "quality",
    "labelling",
    "forecasting",
    "models",
    "audits",
    "reports",
    "streams",
)


def discover_queries() -> dict[str, Query]:
    modules = [
        importlib.import_module(f"{__package__}.{module_name}")
        for module_name in _QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for `query`, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
