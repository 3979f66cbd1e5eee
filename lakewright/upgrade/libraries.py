"""Check whether a workload's pinned libraries can be installed on its target runtime.

An incompatible pin is a hard blocker only if the library has no compatible release.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.logic import first_match, is_true, make_struct
from lakewright.functions.versions import parse_version, version_number
from lakewright.notebooks.cells import explode_cells, logical
from lakewright.notebooks.corpus import read_sources
from lakewright.plans.skew import skew_join
from lakewright.plans.workspace import materialize
from lakewright.sources.files import write_json
from lakewright.sources.trees import scan_text_corpus
from lakewright.upgrade.rules import HARD_BLOCKER
from lakewright.upgrade.runtimes import RUNTIMES, Runtimes, get_component_version

# A release supports Python versions from min_python to max_python, inclusive. Null means unbounded.
RELEASE_SCHEMA = "library string, release string, min_python string, max_python string"

_PACKAGE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._-]*+"
_PIN_PATTERN = rf"""(?<![^\s"'])({_PACKAGE_NAME_PATTERN})(?:\[[^\]\s]*+\])?\h*+==\h*+([0-9][A-Za-z0-9.+!]*+)(?!\*)"""
# Matches a pip command or a requirements file line, excluding any trailing comment.
_REQUIREMENT_LINE_PATTERN = rf"""(?m)^(?:# MAGIC )?\h*+((?:[%!]pip\h++install\h|(?={_PACKAGE_NAME_PATTERN}(?:\[[^\]\s]*+\])?\h*+==))[^#\n]*+)"""


def read_requirement_texts(
    spark: SparkSession, roots: Sequence[str], workload_id: int = 0
) -> DataFrame:
    """Read the requirements files and notebook pip commands under ``roots``, and assign them to ``workload_id``."""
    commands = F.regexp_extract_all(logical("text"), F.lit(r"(?m)^\h*+[%!]pip\h.*"), 0)
    notebook_commands = explode_cells(read_sources(spark, roots)).select(
        F.explode(commands).alias("text")
    )
    files = (
        scan_text_corpus(spark, roots, [".txt"])
        .filter(F.col("path").contains("requirements"))
        .select("text")
    )
    return notebook_commands.union(files).select(
        F.lit(workload_id).cast("bigint").alias("workload_id"), "text"
    )


def parse_pins(texts: DataFrame) -> DataFrame:
    """Parse ``(workload_id, text)`` rows into distinct ``(workload_id, library, pinned_release)`` rows.

    Each text contains requirements file lines or ``%pip install`` commands. Only ``name==version`` counts as a pin.
    """
    lines = texts.select(
        "workload_id",
        F.explode(F.regexp_extract_all("text", F.lit(_REQUIREMENT_LINE_PATTERN))).alias(
            "line"
        ),
    )
    names, releases = (
        F.regexp_extract_all("line", F.lit(_PIN_PATTERN), group) for group in (1, 2)
    )
    pins = F.zip_with(
        names,
        releases,
        lambda name, release: make_struct(
            library=_normalize_package_name(name), pinned_release=release
        ),
    )
    return lines.select("workload_id", F.inline(pins)).distinct()


def check_pins(
    pins: DataFrame,
    releases: DataFrame,
    workloads: DataFrame,
    runtimes: Runtimes = RUNTIMES,
) -> DataFrame:
    """Return the pins of known workloads with their ``target_python``, ``status`` and ``workload_blocked`` flag.

    The status is 'unknown' for an unlisted runtime, 'compatible' if the pinned release supports it, 'repin' if another
    release does, and 'blocked' otherwise. For 'repin', ``suggested_release`` is the latest compatible release.
    """
    target_python = get_component_version(
        parse_version(F.col("target_runtime")), "python", runtimes
    ).alias("target_python")
    with_python = skew_join(
        pins,
        workloads.select("workload_id", target_python),
        ["workload_id"],
        "inner",
        split_by="library",
    )

    join_keys = ["library", "target_python"]
    compatible = _get_compatible_releases(releases, runtimes)
    version_parts = F.regexp_extract_all("release", F.lit("[0-9]+"), 0).try_cast(
        "array<bigint>"
    )
    latest = compatible.groupBy(*join_keys).agg(
        F.max(F.struct(version_parts, "release"))["release"].alias("newest")
    )
    compatible_pins = compatible.select(
        *join_keys,
        F.col("release").alias("pinned_release"),
        F.lit(True).alias("installs"),
    )
    with_latest = skew_join(
        with_python, latest, join_keys, "left", split_by="workload_id"
    )
    joined = skew_join(
        with_latest,
        compatible_pins,
        [*join_keys, "pinned_release"],
        "left",
        split_by="workload_id",
    )

    status_cases = [
        (F.isnull("target_python"), "unknown"),
        (F.col("installs"), "compatible"),
    ]
    status = first_match([*status_cases, (F.isnotnull("newest"), "repin")], "blocked")
    suggested_release = F.when(status == "repin", F.col("newest")).alias(
        "suggested_release"
    )
    pin_columns = "workload_id", "library", "pinned_release"
    checked_pins = materialize(
        joined.select(
            *pin_columns, "target_python", status.alias("status"), suggested_release
        )
    )

    blocked_counts = (
        checked_pins.filter(F.col("status") == "blocked").groupBy("workload_id").count()
    )
    with_counts = skew_join(
        checked_pins, blocked_counts, ["workload_id"], "left", split_by="library"
    )
    return with_counts.select(
        *checked_pins.columns, is_true(F.col("count") > 0).alias("workload_blocked")
    )


def to_blocker_findings(checked_pins: DataFrame) -> DataFrame:
    """Convert each blocked pin from :func:`check_pins` into a finding."""
    advice_template = "No release of %s installs on Python %s. Replace the library, or choose another runtime."
    finding_columns = {
        "rule_id": F.lit("library-unavailable"),
        "category": F.lit(HARD_BLOCKER),
        "severity": F.lit("Blocker"),
        "advice": F.format_string(advice_template, "library", "target_python"),
    }
    blocked_pins = checked_pins.filter(F.col("status") == "blocked").drop(
        "status", "suggested_release", "workload_blocked"
    )
    return blocked_pins.withColumns(finding_columns)


def report_library_blockers(
    texts: DataFrame, releases: DataFrame, workloads: DataFrame, output_path: str
) -> DataFrame:
    """Check the pins in ``texts`` and write the blocked ones as JSON findings to the new directory ``output_path``."""
    checked_pins = check_pins(parse_pins(texts), releases, workloads)
    write_json(to_blocker_findings(checked_pins), output_path)
    return checked_pins


def _normalize_package_name(name: Column) -> Column:
    """Normalize a package name according to PEP 503."""
    return F.lower(F.regexp_replace(name, "[-_.]+", "-"))


def _get_compatible_releases(releases: DataFrame, runtimes: Runtimes) -> DataFrame:
    """Return one row per release and ``target_python`` it supports, limited to the Python versions in ``runtimes``."""
    python_versions = F.lit(sorted({runtime.python for runtime in runtimes.values()}))
    target_python, min_python, max_python = (
        version_number(F.col(name))
        for name in ("target_python", "min_python", "max_python")
    )
    return (
        releases.dropna(subset=["library", "release"])
        .withColumn("target_python", F.explode(python_versions))
        .filter(
            ~is_true(target_python < min_python) & ~is_true(target_python > max_python)
        )
        .select(
            _normalize_package_name(F.col("library")).alias("library"),
            "release",
            "target_python",
        )
        .distinct()
    )
