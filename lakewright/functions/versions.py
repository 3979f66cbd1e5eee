"""Versions in runtime labels such as ``10.4.x-scala2.12`` or ``15.4 LTS``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.text import unicode_regex


def parse_version(label: Column) -> Column:
    """Extract the leading ``major.minor`` string from a label, ignoring leading whitespace; null if there is none."""
    return F.nullif(
        F.regexp_extract(label, unicode_regex(r"\A\s*([0-9]+\.[0-9]+)"), 1), F.lit("")
    )


def version_number(version: Column) -> Column:
    """Convert a ``major.minor`` string to an array of two integers, so that 9.1 sorts before 10.4."""
    parts = (
        F.substring_index(version, ".", index).try_cast("bigint") for index in (1, -1)
    )
    return F.when(version.isNotNull(), F.array(*parts))
