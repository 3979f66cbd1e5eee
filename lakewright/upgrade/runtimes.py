"""Known runtime versions and upgrade path planning between them."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.collections import lookup_value
from lakewright.functions.logic import is_true, let, make_struct
from lakewright.functions.versions import parse_version, version_number


class Runtime(NamedTuple):
    """The Spark and Python versions bundled with a runtime."""

    spark: str
    python: str


Runtimes = Mapping[str, Runtime]

# The long-term-support runtimes, oldest first.
RUNTIMES = {
    "9.1": Runtime("3.1", "3.8"),
    "10.4": Runtime("3.2", "3.8"),
    "11.3": Runtime("3.3", "3.9"),
    "12.2": Runtime("3.3", "3.9"),
    "13.3": Runtime("3.4", "3.10"),
    "14.3": Runtime("3.5", "3.10"),
    "15.4": Runtime("3.5", "3.11"),
    "16.4": Runtime("3.5", "3.12"),
}
# Component versions assumed for an unknown source or target runtime, chosen so that no rule is missed.
FALLBACK_VERSIONS = {"source": "0.0", "target": "99.99"}

# An upgrade spanning at least this many runtime major versions, or Spark minor versions, must be staged.
STAGING_MAJOR_THRESHOLD = 4
STAGING_SPARK_MINOR_THRESHOLD = 2


def parse_runtime_versions(workloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each workload's runtime labels into ``source_version`` and ``target_version`` (null if unparseable)."""
    versions = (
        parse_version(F.col(f"{side}_runtime")).alias(f"{side}_version")
        for side in FALLBACK_VERSIONS
    )
    return workloads.select("workload_id", *versions, *keep)


def get_component_version(
    version: Column, component: str, runtimes: Runtimes, default: str | None = None
) -> Column:
    """Return a runtime's 'spark' or 'python' version, or ``default`` if the runtime is unknown."""
    return lookup_value(
        version,
        {name: getattr(runtime, component) for name, runtime in runtimes.items()},
        default,
    )


def resolve_upgrade_versions(
    workloads: DataFrame, runtimes: Runtimes = RUNTIMES, keep: Sequence[str] = ()
) -> DataFrame:
    """Extend :func:`parse_runtime_versions` with component versions (``source_spark``, ``target_python``, etc.).

    Columns listed in ``keep`` are passed through.
    """
    return _with_component_versions(parse_runtime_versions(workloads, keep), runtimes)


def _with_component_versions(upgrades: DataFrame, runtimes: Runtimes) -> DataFrame:
    component_columns = {}
    for component in Runtime._fields:
        for side, fallback in FALLBACK_VERSIONS.items():
            version = F.col(f"{side}_version")
            component_version = get_component_version(
                version, component, runtimes, fallback
            )
            component_columns[f"{side}_{component}"] = F.when(
                version.isNotNull(), component_version
            )
    return upgrades.withColumns(component_columns)


def plan_upgrade_paths(
    workloads: DataFrame, runtimes: Runtimes = RUNTIMES
) -> DataFrame:
    """Return each workload's version gap, whether it needs staging, and its intermediate runtimes (``stops``)."""
    source = F.col("source_version")
    target = F.col("target_version")
    return (
        parse_runtime_versions(workloads)
        .withColumns(_compute_version_gap(source, target, runtimes))
        .withColumn(
            "stops",
            F.when(
                F.col("needs_staging"),
                _plan_intermediate_runtimes(source, target, runtimes),
            ).otherwise(F.array()),
        )
    )


def plan_upgrade_legs(workloads: DataFrame, runtimes: Runtimes = RUNTIMES) -> DataFrame:
    """Return the columns of :func:`resolve_upgrade_versions` for each 1-based ``leg`` of an upgrade path.

    Workloads without a source or target version are dropped.
    """
    plans = plan_upgrade_paths(workloads, runtimes).dropna(
        subset=["source_version", "target_version"]
    )
    version_pairs = F.arrays_zip(
        F.array_prepend("stops", F.col("source_version")).alias("source_version"),
        F.array_append("stops", F.col("target_version")).alias("target_version"),
    )
    legs = plans.select(
        "workload_id", F.posexplode(version_pairs).alias("position", "ends")
    )
    return _with_component_versions(
        legs.select("workload_id", (F.col("position") + 1).alias("leg"), "ends.*"),
        runtimes,
    )


def _compute_version_gap(
    source: Column, target: Column, runtimes: Runtimes
) -> dict[str, Column]:
    spark_minors = {
        name: int(runtime.spark.split(".")[1]) for name, runtime in runtimes.items()
    }
    major_gap = (version_number(target)[0] - version_number(source)[0]).try_cast("int")
    minor_gap = lookup_value(target, spark_minors) - lookup_value(source, spark_minors)
    needs_staging = (major_gap >= STAGING_MAJOR_THRESHOLD) | is_true(
        minor_gap >= STAGING_SPARK_MINOR_THRESHOLD
    )
    return {
        "runtime_majors": major_gap,
        "spark_minors": minor_gap,
        "needs_staging": needs_staging,
    }


def _plan_intermediate_runtimes(
    source: Column, target: Column, runtimes: Runtimes
) -> Column:
    """Greedily select intermediate runtimes from the known runtimes between ``source`` and ``target``.

    A runtime is selected if upgrading from the previous stop directly to the runtime after it would need staging.
    """

    def is_intermediate(version: Column) -> Column:
        return (version_number(source) < version_number(version)) & (
            version_number(version) < version_number(target)
        )

    def append_stop_if_needed(stops: Column, step: Column) -> Column:
        last_stop = F.coalesce(F.try_element_at(stops, F.lit(-1)), source)
        needs_staging = _compute_version_gap(last_stop, step["following"], runtimes)[
            "needs_staging"
        ]
        return F.when(needs_staging, F.array_append(stops, step["runtime"])).otherwise(
            stops
        )

    def pair_with_next(versions: Column) -> Column:
        return F.transform(
            versions,
            lambda version, i: make_struct(
                runtime=version, following=F.coalesce(F.get(versions, i + 1), target)
            ),
        )

    steps = let(F.filter(F.lit(list(runtimes)), is_intermediate), pair_with_next)
    return F.aggregate(steps, F.array().cast("array<string>"), append_stop_if_needed)
