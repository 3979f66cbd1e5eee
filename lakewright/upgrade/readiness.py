"""Scan notebooks for upgrade risks and aggregate the findings by workload, rule and upgrade leg."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.logic import first_match, make_struct
from lakewright.functions.text import unicode_regex
from lakewright.notebooks.cells import (
    explode_cells,
    has_extension,
    read_error,
    find_unreadable_notebooks,
)
from lakewright.notebooks.search import candidate_lines, snippet
from lakewright.plans.parallelism import run_concurrently
from lakewright.plans.skew import merge_join, skew_join
from lakewright.sources.files import store_json, write_json
from lakewright.sources.trees import SOURCE_EXTENSIONS
from lakewright.upgrade.rules import (
    BRIDGEABLE,
    CODE_CHANGE,
    HARD_BLOCKER,
    RULES,
    Rule,
    applies,
    rules_to_array,
)
from lakewright.upgrade.runtimes import (
    RUNTIMES,
    Runtimes,
    plan_upgrade_legs,
    resolve_upgrade_versions,
)

CATEGORY_COUNT_COLUMNS = {
    "bridgeable": BRIDGEABLE,
    "code_changes": CODE_CHANGE,
    "hard_blockers": HARD_BLOCKER,
}

_NO_MATCH = -1


def scan_upgrade_risks(
    notebooks: DataFrame,
    workloads: DataFrame,
    rules: Sequence[Rule] = RULES,
    runtimes: Runtimes = RUNTIMES,
) -> DataFrame:
    """Return one finding per source line and matching rule that applies to the workload's upgrade, with fix advice."""
    with_versions = skew_join(
        _match_rules(notebooks, rules),
        resolve_upgrade_versions(workloads, runtimes),
        ["workload_id"],
        "inner",
        split_by="notebook_id",
        key_source=lambda: notebooks,
    )
    findings = with_versions.withColumn(
        "rule", rules_to_array(rules)[F.col("rule_index")]
    ).filter(applies(F.col("rule")))
    return findings.select(
        "notebook_id",
        "workload_id",
        "file_path",
        "cell_index",
        (F.col("line_index") + 1).alias("line_no"),
        "rule.rule_id",
        "rule.category",
        "rule.severity",
        "cell_language",
        snippet(),
        "rule.advice",
    )


def find_scan_errors(notebooks: DataFrame) -> DataFrame:
    """Return the source files that the scan cannot read, and whose risks are therefore unknown."""
    return find_unreadable_notebooks(
        notebooks.filter(
            has_extension(*SOURCE_EXTENSIONS) | read_error(notebooks).isNotNull()
        )
    )


def report_upgrade_risks(
    notebooks: DataFrame,
    workloads: DataFrame,
    output_path: str,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Write the findings to ``output_path/findings`` and the scan errors to ``output_path/errors``, as JSON."""
    write_tasks = [
        lambda: store_json(
            scan_upgrade_risks(notebooks, workloads, rules), f"{output_path}/findings"
        ),
        lambda: write_json(find_scan_errors(notebooks), f"{output_path}/errors"),
    ]
    findings, _ = run_concurrently(notebooks.sparkSession, write_tasks)
    return findings


def aggregate_findings_by_rule(findings: DataFrame) -> DataFrame:
    """Count the findings, affected notebooks and affected workloads for each rule, as an effort estimate."""
    rule_columns = ["rule_id", "category", "severity"]
    per_workload = findings.groupBy(*rule_columns, "workload_id").agg(
        F.count("*").alias("findings"),
        F.count_distinct("notebook_id").alias("notebooks"),
    )
    return per_workload.groupBy(*rule_columns).agg(
        F.sum("findings").alias("findings"),
        F.sum("notebooks").alias("notebooks"),
        F.count("*").alias("workloads"),
    )


def summarize_readiness(
    notebooks: DataFrame,
    workloads: DataFrame,
    rules: Sequence[Rule] = RULES,
    runtimes: Runtimes = RUNTIMES,
    pins: DataFrame | None = None,
) -> DataFrame:
    """Return each workload's source and target versions, active rules, finding counts, verdict and bridge settings.

    Pass the result of :func:`~lakewright.upgrade.libraries.check_pins` as ``pins`` to include library compatibility.
    Each blocked pin adds a hard blocker. ``repins`` counts the pins that need another release, which the verdict
    treats as required changes.
    """
    upgrades = resolve_upgrade_versions(workloads, runtimes).withColumn(
        "with_unconditional", F.lit(True)
    )
    summary = _with_findings(upgrades, notebooks, rules)
    is_unknown = F.isnull("source_version") | F.isnull("target_version")
    change_count = F.col("findings")
    if pins is not None:
        status_by_column = {
            "blocked": "blocked",
            "repins": "repin",
            "unchecked_pins": "unknown",
        }
        count_exprs = (
            F.count_if(F.col("status") == status).alias(name)
            for name, status in status_by_column.items()
        )
        pin_counts = pins.groupBy("workload_id").agg(*count_exprs)
        summary = merge_join(summary, pin_counts, "workload_id", "left").fillna(
            0, list(status_by_column)
        )
        summary = summary.withColumn(
            "hard_blockers", F.col("hard_blockers") + F.col("blocked")
        ).drop("blocked")
        is_unknown = is_unknown | (F.col("unchecked_pins") > 0)
        change_count = change_count + F.col("repins")
    verdict_cases = [
        (F.col("hard_blockers") > 0, "blocked"),
        (is_unknown, "unknown"),
        (change_count == 0, "ready"),
    ]
    return summary.withColumn(
        "verdict", first_match(verdict_cases, "ready_with_changes")
    )


def report_readiness(
    notebooks: DataFrame,
    workloads: DataFrame,
    output_path: str,
    rules: Sequence[Rule] = RULES,
    pins: DataFrame | None = None,
) -> DataFrame:
    """Write the result of :func:`summarize_readiness` as one JSON record per workload, and return it."""
    return store_json(
        summarize_readiness(notebooks, workloads, rules, pins=pins), output_path
    )


def aggregate_findings_by_leg(
    notebooks: DataFrame,
    workloads: DataFrame,
    rules: Sequence[Rule] = RULES,
    runtimes: Runtimes = RUNTIMES,
) -> DataFrame:
    """Count the findings that must be resolved before each leg of a workload's planned upgrade path.

    Unconditional rules are counted on the first leg only, so the per-leg counts sum to the total for the upgrade.
    """
    legs = plan_upgrade_legs(workloads, runtimes).withColumn(
        "with_unconditional", F.col("leg") == 1
    )
    return _with_findings(legs, notebooks, rules).select(
        "workload_id",
        "leg",
        "source_version",
        "target_version",
        "findings",
        *CATEGORY_COUNT_COLUMNS,
        "bridge_settings",
    )


def _match_rules(notebooks: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per logical line and matching ``rule_index``, skipping ``#`` comments.

    All rules are evaluated and inactive ones are filtered out later, so that only findings are shuffled rather than
    whole source files.
    """
    patterns = [rule.pattern for rule in rules]
    cells = explode_cells(
        notebooks.filter(has_extension(*SOURCE_EXTENSIONS)), "workload_id", "file_path"
    )
    lines = candidate_lines(cells, patterns).filter(
        ~F.col("line").rlike(unicode_regex(r"\A\s*#"))
    )
    match_indexes = (
        F.when(pattern.matches(), index).otherwise(_NO_MATCH)
        for index, pattern in enumerate(patterns)
    )
    return lines.withColumn(
        "rule_index", F.explode(F.array_remove(F.array(*match_indexes), _NO_MATCH))
    )


def _with_findings(
    upgrades: DataFrame, notebooks: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Add ``active_rules``, total and per-category finding counts, and ``bridge_settings`` to each upgrade."""
    match_counts = (
        _match_rules(notebooks, rules)
        .groupBy("workload_id", "rule_index")
        .count()
        .groupBy("workload_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rule_index", "count"))).alias(
                "matches"
            )
        )
    )

    def summarize_if_active(rule: Column, index: Column) -> Column:
        is_active = applies(rule) & (
            F.col("with_unconditional") | (rule["component"] != "")
        )
        rule_fields = {
            field: rule[field] for field in ("rule_id", "category", "bridge")
        }
        return F.when(
            is_active,
            make_struct(
                **rule_fields, findings=F.coalesce(F.col("matches")[index], F.lit(0))
            ),
        )

    def sum_findings(active_rules: Column) -> Column:
        return F.aggregate(
            active_rules["findings"],
            F.lit(0).cast("bigint"),
            lambda acc, count: acc + count,
        )

    def filter_by_category(category: int) -> Column:
        return F.filter("active_rules", lambda rule: rule["category"] == category)

    bridges = F.filter("active_rules", lambda rule: rule["findings"] > 0)["bridge"]
    summary_columns = {
        "findings": sum_findings(F.col("active_rules")),
        **{
            name: sum_findings(filter_by_category(category))
            for name, category in CATEGORY_COUNT_COLUMNS.items()
        },
        "bridge_settings": F.array_distinct(F.array_compact(bridges)),
    }
    return (
        merge_join(upgrades, match_counts, "workload_id", "left")
        .withColumn(
            "active_rules",
            F.array_compact(F.transform(rules_to_array(rules), summarize_if_active)),
        )
        .withColumns(summary_columns)
        .drop("matches", "with_unconditional")
    )
