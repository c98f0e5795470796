"""Built-in queries: each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that write tables, topics or models take an `output` directory, which defaults to a new one
under `spark.checkpoint.dir`. Most have an equivalent DuckDB query in the ``sql`` directory.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from pkgutil import iter_modules

from pyspark.sql import DataFrame

# Default ZIPs published by the built-in queries.
HOME_ZIPS = (75252, 75080, 75082, 75074, 75093)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    queries = {}
    for module_info in iter_modules(__path__):
        module = import_module(f"{__name__}.{module_info.name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = query
    return dict(sorted(queries.items()))


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return (resources.files(__name__) / "sql" / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the DuckDB SQL for `name`, expanding each ``$other`` to ``other.sql`` as a subquery."""
    sql = (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql(match[1])})", sql)
