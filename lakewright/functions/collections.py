"""Array and map helpers that tolerate invalid indexes and duplicate keys."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.logic import let, make_struct


def safe_element_at(array: Column, index: Column) -> Column:
    """Return the element at the 1-based ``index`` (-1 is the last), or null if the index is 0 or out of bounds."""
    return F.when(
        (index != 0) & (index >= -F.size(array)), F.try_element_at(array, index)
    )


def deduplicate_by_key(entries: Column, key: str) -> Column:
    """Deduplicate an array of structs by ``key``, keeping the last occurrence. Drop null keys and sort by key."""
    indexed_entries = F.transform(
        entries, lambda entry, i: make_struct(key=entry[key], at=i, entry=entry)
    )
    sorted_entries = F.sort_array(
        F.filter(indexed_entries, lambda item: item["key"].isNotNull())
    )

    def keep_last_per_key(items: Column) -> Column:
        return F.filter(
            items, lambda item, i: ~item["key"].eqNullSafe(F.get(items, i + 1)["key"])
        )

    return let(sorted_entries, keep_last_per_key)["entry"]


def typed_literal(value: Any, schema: str) -> Column:
    """Convert nested Python lists and dicts to a constant column of type ``schema``."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def lookup_value(
    key: Column,
    mapping: Mapping[str, str] | Mapping[str, int],
    default: str | int | None = None,
) -> Column:
    """Look up ``key`` in a small mapping with string or integer values, falling back to ``default``."""
    value_type = (
        "int" if all(isinstance(value, int) for value in mapping.values()) else "string"
    )
    return F.coalesce(
        typed_literal(dict(mapping), f"map<string, {value_type}>")[key], F.lit(default)
    )
