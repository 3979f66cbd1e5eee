"""Reference implementations of the upgrade jobs."""

import re
from collections import defaultdict
from itertools import product

from lakewright.upgrade.review import (
    CODE_RISK_RULES,
    BRIDGE_SETTING_PATTERNS,
    build_configuration_rules,
)
from lakewright.upgrade.rules import RULES
from lakewright.upgrade.runtimes import RUNTIMES, Runtime
from tests.brute_force.notebooks import (
    parse_cells,
    is_code,
    key_of,
    flatten_lines,
    get_table_mapping,
    shadowed_names,
)

SCANNED_EXTENSIONS = (".py", ".ipynb", ".sql", ".scala", ".r")


def parse_versions(workload):
    labels = (workload.get(f"{side}_runtime") or "" for side in ("source", "target"))
    return [
        next(iter(re.findall(r"\A\s*([0-9]+\.[0-9]+)", label)), None)
        for label in labels
    ]


def number(version):
    return tuple(map(int, version.split(".")))


def get_applicable_rules(workload, rules=RULES):
    source, target = parse_versions(workload)
    runtimes = RUNTIMES.get(source, Runtime("0.0", "0.0")), RUNTIMES.get(
        target, Runtime("99.99", "99.99")
    )

    def is_in_upgrade_range(component, release):
        start, end = (number(getattr(runtime, component)) for runtime in runtimes)
        return start < number(release) <= end

    return [
        rule
        for rule in rules
        if source
        and target
        and (not rule.since or is_in_upgrade_range(*rule.since.split()))
    ]


def upgrade_active_rules(workload):
    return [
        (workload["workload_id"], rule.rule_id, rule.category, rule.severity)
        for rule in get_applicable_rules(workload)
    ]


def upgrade_risk_scan(notebook):
    if not notebook["file_path"].lower().endswith(SCANNED_EXTENSIONS):
        return
    lines = [
        line
        for line in flatten_lines(parse_cells(notebook))
        if line.logical.strip()[:1] != "#"
    ]
    for rule in get_applicable_rules(notebook["workload"]):
        for line in lines:
            if re.search(rule.regex, line.logical):
                location = notebook["notebook_id"], line.cell.index, line.index + 1
                yield *location, rule.rule_id, rule.category, rule.severity, line.cell.language, line.logical.strip()[
                    :160
                ]


def upgrade_documented_risks(notebook):
    def is_comment(line):
        return line.logical.strip().startswith(
            ("#", "--") if line.cell.language == "sql" else "#"
        )

    lines = [
        line for line in flatten_lines(parse_cells(notebook)) if not is_comment(line)
    ]
    applied_settings = {
        setting
        for setting, (regex, _) in BRIDGE_SETTING_PATTERNS.items()
        for line in lines
        if re.search(regex, line.logical)
    }
    for rule, line in product(
        get_applicable_rules(
            notebook["workload"], [*CODE_RISK_RULES, *build_configuration_rules()]
        ),
        lines,
    ):
        if notebook["file_path"].lower().endswith(SCANNED_EXTENSIONS) and re.search(
            rule.regex, line.logical
        ):
            yield notebook[
                "notebook_id"
            ], line.cell.index, line.index + 1, rule.rule_id, rule.bridge in applied_settings


def count_by_category(findings):
    return [sum(row[4] == category for row in findings) for category in (1, 2, 3)]


def get_bridge_settings(findings):
    matched_rule_ids = {row[3] for row in findings}
    return list(
        dict.fromkeys(
            rule.bridge
            for rule in RULES
            if rule.bridge and rule.rule_id in matched_rule_ids
        )
    )


def upgrade_readiness_report(workloads, notebooks):
    findings_by_workload = {workload["workload_id"]: [] for workload in workloads}
    for notebook in notebooks:
        findings_by_workload.get(notebook["workload_id"], []).extend(
            upgrade_risk_scan(notebook)
        )
    for workload in workloads:
        findings = findings_by_workload[workload["workload_id"]]
        verdict = (
            "unknown"
            if None in parse_versions(workload)
            else "ready_with_changes" if findings else "ready"
        )
        yield workload["workload_id"], len(findings), *count_by_category(
            findings
        ), verdict, get_bridge_settings(findings)


def tables(workload, access):
    return {
        name.lower()
        for name in workload.get(f"tables_{access}") or []
        if name is not None
    }


def upgrade_waves(workloads):
    read = {workload["workload_id"]: tables(workload, "read") for workload in workloads}
    written = {
        workload["workload_id"]: tables(workload, "written") for workload in workloads
    }
    dependencies = {
        a: {b for b in read if a != b and written[a] & read[b]} for a in read
    }
    waves, wave = {}, 0
    while ready := [
        a for a in dependencies if a not in waves and dependencies[a] <= waves.keys()
    ]:
        waves |= dict.fromkeys(ready, wave)
        wave += 1
    return [
        (a, len(dependencies[a]), waves.get(a), a not in waves) for a in dependencies
    ]


def upgrade_cutover_groups(workloads):
    written = {
        workload["workload_id"]: tables(workload, "written") for workload in workloads
    }
    used = {
        w["workload_id"]: tables(w, "read") | tables(w, "written") for w in workloads
    }
    groups = {a: {a} for a in used}
    for a, b in ((a, b) for a in used for b in used if written[a] & used[b]):
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [(a, min(group), len(group)) for a, group in groups.items()]


def upgrade_scan_errors(notebook):
    if (
        notebook["file_path"].lower().endswith(SCANNED_EXTENSIONS)
        and parse_cells(notebook) is None
    ):
        yield notebook["notebook_id"], notebook["file_path"]


def upgrade_rule_totals(notebooks):
    matches_by_rule = defaultdict(list)
    for notebook in notebooks:
        for finding in upgrade_risk_scan(notebook):
            matches_by_rule[finding[3:6]].append(
                (notebook["notebook_id"], notebook["workload_id"])
            )
    return [
        (*rule, len(matches), *(len(set(ids)) for ids in zip(*matches)))
        for rule, matches in matches_by_rule.items()
    ]


def upgrade_leg_findings(workload_id, path, notebooks):
    """Scan each leg of ``path``, the list of runtimes from source to target, as a separate upgrade."""
    unversioned_rule_ids = {rule.rule_id for rule in RULES if not rule.since}
    for leg, (source, target) in enumerate(zip(path, path[1:]), start=1):
        overrides = {"workload": {"source_runtime": source, "target_runtime": target}}
        findings = [
            row
            for n in notebooks
            for row in upgrade_risk_scan(n | overrides)
            if leg == 1 or row[3] not in unversioned_rule_ids
        ]
        yield workload_id, leg, source, target, len(findings), *count_by_category(
            findings
        ), get_bridge_settings(findings)


def jump_size(workload):
    versions = parse_versions(workload)
    major_gap = (
        None if None in versions else number(versions[1])[0] - number(versions[0])[0]
    )
    if major_gap is None or abs(major_gap) >= 2**31:
        return workload["workload_id"], *versions, None, None, None
    spark_minors = [
        number(RUNTIMES[version].spark)[1]
        for version in versions
        if version in RUNTIMES
    ]
    minor_gap = spark_minors[1] - spark_minors[0] if len(spark_minors) == 2 else None
    return (
        workload["workload_id"],
        *versions,
        major_gap,
        minor_gap,
        major_gap >= 4 or (minor_gap or 0) >= 2,
    )


def workload_table_lineage(notebooks):
    name_pattern = r"(`?[a-z_][\w`]*(?:\s*\.\s*[\w`]+)*)"
    prefix_patterns = {
        "read": r"""(?:\b(?:from|join)\s+|\.table\(\s*['"])""",
        "write": r"""(?:\b(?:into|update|table)\s+(?:table\s+|if\s+(?:not\s+)?exists\s+)?|\.saveAsTable\(\s*['"])""",
    }
    lineage = defaultdict(set)
    for notebook in (notebook for notebook in notebooks if notebook["workload"]):
        workload = notebook["workload"]
        mapping = get_table_mapping(notebook)
        local_names = {name for _, name in shadowed_names(notebook)}
        qualifiers = {
            0: (workload["default_database"] or "").strip().lower(),
            1: "hive_metastore",
        }
        for cell, access in product(parse_cells(notebook) or [], prefix_patterns):
            code_lines = (
                line.logical for line in flatten_lines([cell]) if is_code(line)
            )
            text = "\n".join(
                line
                for line in code_lines
                if not re.match(r"(?i)\s*from\s+\S+\s+import\b", line)
            )
            for reference in (
                set(
                    map(
                        key_of,
                        re.findall(
                            prefix_patterns[access] + name_pattern, text, re.IGNORECASE
                        ),
                    )
                )
                - local_names
            ):
                qualified_name = ".".join(
                    filter(None, [qualifiers.get(reference.count(".")), reference])
                )
                table = mapping.get(qualified_name, qualified_name).lower()
                declared = table in tables(
                    workload, "read" if access == "read" else "written"
                )
                lineage[workload["workload_id"], table, access, declared].add(
                    notebook["notebook_id"]
                )
    return [(*key, len(ids), declared) for (*key, declared), ids in lineage.items()]
