"""Load DuckDB SQL equivalents of the predefined queries, used to validate them against an independent engine.

Each SQL file is named after its query, lives in the ``sql`` directory next to the query's module, and expects the
input tables as views. A ``${name}`` placeholder includes ``name.sql`` from the same directory as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_sql_path(query: Callable) -> Path:
    """Return the path of a query function's SQL file, which may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def load_sql(query: Callable) -> str:
    """Return a query function's SQL with all includes expanded."""
    return _expand_includes(get_sql_path(query))


def _expand_includes(path: Path) -> str:
    text = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{_expand_includes(path.with_stem(match[1]))})",
        text,
    )
