"""Parse option lists and storage URIs such as ``abfss://container@account.dfs.<domain>/path``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.text import strip, unicode_regex

UNKNOWN = "unknown"


def parse_storage_fields(uri: Column, domain: str) -> dict[str, Column]:
    """Extract ``container``, ``account`` and ``endpoint`` ('dfs' or 'blob'); all are 'unknown' for unmatched URIs."""
    pattern = rf"abfss://([^@]+)@([^.]+)\.(blob|dfs)\.{re.escape(domain)}"
    return {
        field: F.coalesce(
            F.nullif(F.regexp_extract(uri, pattern, group), F.lit("")), F.lit(UNKNOWN)
        )
        for group, field in enumerate(("container", "account", "endpoint"), start=1)
    }


def get_option_value(options: Column, key: str) -> Column:
    """Return the trimmed value of the first ``key`` in a ``key -> value, ...`` string, or 'unknown' if absent."""
    value = F.regexp_extract(
        options, unicode_regex(rf"{re.escape(key)}\s*->\s*([^,]+)"), 1
    )
    return F.when(value != "", strip(value)).otherwise(UNKNOWN)


def strip_trailing_slashes(path: Column) -> Column:
    """Remove trailing slashes from ``path``."""
    return F.rtrim(path, F.lit("/"))


def is_under_path(path: Column, base_path: Column) -> Column:
    """Return whether ``path`` is the directory ``base_path`` or a descendant of it; null if either input is null."""
    return F.concat(path, F.lit("/")).startswith(
        F.concat(strip_trailing_slashes(base_path), F.lit("/"))
    )


def ancestors(path: Column) -> Column:
    """Return every base path satisfying :func:`is_under_path` for ``path``, without trailing slashes, as equi-join keys."""
    depths = F.sequence(F.lit(1), F.array_size(F.split(path, "/")))
    return F.transform(
        depths,
        lambda depth: F.call_function("substring_index", path, F.lit("/"), depth),
    )


def uri_root(uri: Column) -> Column:
    """Return the URI up to and including the slash after its authority, or the full URI if there is no such slash."""
    return F.left(uri, F.length(F.substring_index(uri, "/", 3)) + 1)
