"""Upgrade risks that need manual review, in addition to the rules of the readiness scan.

Whether a flagged line breaks depends on the data or the cluster, so these findings do not affect the readiness verdict.
Both source files and the workloads' deployment bundles are scanned. A finding is *mitigated* if the same file already
sets the config that controls the behaviour.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.collections import lookup_value
from lakewright.functions.logic import is_true
from lakewright.notebooks.search import SNIPPET_LENGTH
from lakewright.upgrade.readiness import scan_upgrade_risks
from lakewright.upgrade.rules import (
    ANSI_BRIDGE,
    BRIDGEABLE,
    CODE_CHANGE,
    Rule,
    applies,
    rules_to_array,
)
from lakewright.upgrade.runtimes import RUNTIMES, Runtimes, resolve_upgrade_versions

TIME_ZONE_BRIDGE = "spark.sql.session.timeZone=<the old cluster's zone>"
REBASE_BRIDGE = "spark.sql.parquet.datetimeRebaseModeInRead=LEGACY"
# Maps each bridge setting to a regex for the lines that set it, and a hint substring that all such lines contain.
BRIDGE_SETTING_PATTERNS = {
    ANSI_BRIDGE: (
        r"(?i:spark\.sql\.ansi\.enabled[^A-Za-z0-9]{1,9}false)",
        "ansi.enabled",
    ),
    TIME_ZONE_BRIDGE: (
        r"""spark\.sql\.session\.timeZone['"]?\s*[,=]|(?i:\bset\s+time\s+zone\b)""",
        "zone",
    ),
    REBASE_BRIDGE: (
        r"RebaseMode\w*[^A-Za-z0-9]{1,9}(?i:legacy|corrected)",
        "rebasemode",
    ),
}

# Maps a config key or key prefix to the Spark release that removed or renamed it, and its replacement, if any.
RETIRED_SETTINGS = {
    "spark.sql.adaptive.shuffle.targetPostShuffleInputSize": (
        "3.0",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ),
    "spark.sql.execution.arrow.enabled": (
        "3.0",
        "spark.sql.execution.arrow.pyspark.enabled",
    ),
    "spark.sql.execution.pandas.respectSessionTimeZone": ("3.0", None),
    "spark.sql.fromJsonForceNullableSchema": ("3.0", None),
    "spark.sql.legacy.allowCreatingManagedTableUsingNonemptyLocation": ("3.0", None),
    "spark.sql.parquet.int64AsTimestampMillis": (
        "3.0",
        "spark.sql.parquet.outputTimestampType",
    ),
    "spark.blacklist": ("3.1", "spark.excludeOnFailure"),
    "spark.sql.optimizer.planChangeLog": ("3.1", "spark.sql.planChangeLog"),
    "spark.sql.legacy.avro.datetimeRebaseMode": (
        "3.2",
        "spark.sql.avro.datetimeRebaseMode",
    ),
    "spark.sql.legacy.parquet.datetimeRebaseMode": (
        "3.2",
        "spark.sql.parquet.datetimeRebaseMode",
    ),
    "spark.sql.legacy.parquet.int96RebaseMode": (
        "3.2",
        "spark.sql.parquet.int96RebaseMode",
    ),
    "spark.sql.ansi.strictIndexOperator": ("3.4", None),
}
# Regular expressions for early-generation AWS and Azure instance types.
RETIRED_INSTANCE_TYPES = (
    r"(?:c1|c3|g2|i2|m1|m2|m3|p2|r3|t1)\.[0-9]*(?:micro|small|medium|x?large)",
    r"Standard_(?:A|DS?|H|NC|ND|NV)[0-9]+[mrs]*",
)

_DECIMAL_TYPE_PATTERN = r"(?:decimal(?:type)?|numeric)\s*\("
_BOOLEAN_STRING_PATTERN = r"""['"](?:true|false|yes|no)['"]"""
CODE_RISK_RULES = (
    Rule(
        "decimal-arithmetic",
        rf"(?i:\A(?=.*\b{_DECIMAL_TYPE_PATTERN}).*(?:\)\s*[-+*/]\s*[\w(]|[-+*/]\s*cast\s*\(|\b(?:sum|avg)\s*\())",
        CODE_CHANGE,
        "Warning",
        since="spark 3.3",
        hints=["decimal", "numeric"],
        bridge=ANSI_BRIDGE,
        advice="A result of over 38 digits now fails instead of giving null. Check the precision of each step.",
    ),
    Rule(
        "decimal-overflow",
        rf"""(?i:\A(?>.*?\bcast\s*\()(?:.*\bas\s+|\s*['"]?){_DECIMAL_TYPE_PATTERN}|::\s*{_DECIMAL_TYPE_PATTERN})""",
        BRIDGEABLE,
        "Warning",
        since="spark 3.3",
        hints=["decimal", "numeric"],
        bridge=ANSI_BRIDGE,
        advice="A value with more digits than this type holds now fails. Compare the type with the largest value.",
    ),
    Rule(
        "index-out-of-range",
        r"(?i:\b(?:element_at|elt)\s*\(|\.getItem\(\s*-?\d|(?<![\w.])split\s*\([^()]*\)\s*\[)",
        BRIDGEABLE,
        "Warning",
        since="spark 3.3",
        hints=["element_at", "elt", "getitem", "split"],
        bridge=ANSI_BRIDGE,
        advice="A position beyond the list now fails. try_element_at and get give null there.",
    ),
    Rule(
        "text-to-boolean",
        rf"(?i:\A(?!.*\bspark\.sql\.\w)(?>.*?\b(?:where|and|or|when|on|filter)\b).*[=>]\s*{_BOOLEAN_STRING_PATTERN})",
        BRIDGEABLE,
        "Info",
        since="spark 3.3",
        hints=["true", "false", "yes", "no'", 'no"'],
        bridge=ANSI_BRIDGE,
        advice="If this column is a boolean, compare it with a boolean. If it is text, nothing changes.",
    ),
    Rule(
        "calendar-rebase",
        r"""(?i:['"](?:0\d{3}|1[0-8]\d\d)-\d\d-\d\d|\bint96\b)""",
        BRIDGEABLE,
        "Warning",
        hints=["'0", '"0', "'1", '"1', "int96"],
        bridge=REBASE_BRIDGE,
        advice="Spark 2 wrote days before 1582, and times before 1900, in another calendar. Pin a rebase mode.",
    ),
    Rule(
        "default-time-zone",
        r"(?i:\b(?:from_unixtime|(?:to_)?unix_timestamp|to_timestamp)\s*\(|\bcurrent_date\b|\bdatetime\.now\(\))",
        CODE_CHANGE,
        "Info",
        hints=["time", "current_date"],
        bridge=TIME_ZONE_BRIDGE,
        advice="The result depends on the cluster's time zone, which the new cluster may not share. Pin the zone.",
    ),
)


def build_configuration_rules(
    settings: Mapping[str, tuple[str, str | None]] = RETIRED_SETTINGS,
    instance_types: Sequence[str] = RETIRED_INSTANCE_TYPES,
) -> tuple[Rule, ...]:
    """Build a rule for each retired setting and instance type. Override the defaults to match your platform."""

    def build_setting_rule(name: str, release: str, replacement: str | None) -> Rule:
        advice = f"Spark {release} has retired {name}. " + (
            f"Write {replacement}." if replacement else "Remove it."
        )
        return Rule(
            "removed-setting",
            re.escape(name),
            CODE_CHANGE,
            "Warning",
            advice,
            f"spark {release}",
            ["spark."],
        )

    def build_instance_type_rule(type_regex: str) -> Rule:
        advice = "Newer runtimes are not offered on this generation of machines. Choose a current type."
        setting_regex = (
            rf"(?:node|instance)_type(?:_id)?[^A-Za-z0-9]{{1,9}}(?:{type_regex})\b"
        )
        return Rule(
            "retired-instance-type",
            setting_regex,
            CODE_CHANGE,
            "Warning",
            advice,
            hints=["_type"],
        )

    return *(
        build_setting_rule(name, *details) for name, details in settings.items()
    ), *map(build_instance_type_rule, instance_types)


def scan_review_risks(
    notebooks: DataFrame,
    workloads: DataFrame,
    code_rules: Sequence[Rule] = CODE_RISK_RULES,
    config_rules: Sequence[Rule] = build_configuration_rules(),
    runtimes: Runtimes = RUNTIMES,
) -> DataFrame:
    """Return findings in the same format as the readiness scan, plus a ``mitigated`` flag.

    Only rules that apply to the workload's upgrade are reported, and comment lines are skipped. ``config_rules`` are
    also matched against each key-value pair in the workload's ``bundle_json``; those findings have no notebook or line.
    """
    code_findings = _scan_code(
        notebooks, workloads, [*code_rules, *config_rules], runtimes
    )
    return code_findings.unionByName(
        _scan_bundles(workloads, config_rules, runtimes), allowMissingColumns=True
    )


def _scan_code(
    notebooks: DataFrame,
    workloads: DataFrame,
    rules: Sequence[Rule],
    runtimes: Runtimes,
) -> DataFrame:
    """Scan source files, detecting bridge settings in the same pass through rules that use the bridge as their ID."""
    bridge_rules = [
        Rule(bridge, regex, BRIDGEABLE, "Info", "", hints=[hint])
        for bridge, (regex, hint) in BRIDGE_SETTING_PATTERNS.items()
    ]
    rule_id = F.col("rule_id")
    is_bridge_rule = F.col("rule_id").isin(*BRIDGE_SETTING_PATTERNS)
    is_sql_comment = (F.col("cell_language") == "sql") & F.col("snippet").startswith(
        "--"
    )
    configured_bridges = F.collect_set(F.when(is_bridge_rule, rule_id)).over(
        Window.partitionBy("notebook_id")
    )
    bridge = lookup_value(rule_id, {rule.rule_id: rule.bridge or "" for rule in rules})
    findings = scan_upgrade_risks(
        notebooks, workloads, [*rules, *bridge_rules], runtimes
    ).where(~is_sql_comment)
    return findings.withColumn(
        "mitigated", is_true(F.array_contains(configured_bridges, bridge))
    ).where(~is_bridge_rule)


def _scan_bundles(
    workloads: DataFrame, rules: Sequence[Rule], runtimes: Runtimes
) -> DataFrame:
    """Scan each bundle's key-value pairs. They are extracted by regex, so truncated JSON is scanned too."""
    key_value_pairs = F.regexp_extract_all(
        "bundle_json", F.lit(r'"[^"]*+"\s*+:\s*+(?:"[^"]*+"|[\w.+-]++)'), 0
    )
    match_flags = F.array(
        *(F.regexp_like("member", rule.pattern.compiled) for rule in rules)
    ).cast("array<boolean>")
    matched_rules = F.zip_with(
        rules_to_array(rules),
        match_flags,
        lambda rule, is_match: F.when(is_match & applies(rule), rule),
    )
    upgrades = resolve_upgrade_versions(workloads, runtimes, keep=["bundle_json"])
    return (
        upgrades.withColumn("member", F.explode(F.array_distinct(key_value_pairs)))
        .withColumn("snippet", F.substring("member", 1, SNIPPET_LENGTH))
        .select("workload_id", "snippet", F.inline(F.array_compact(matched_rules)))
        .select(
            "workload_id",
            "rule_id",
            "category",
            "severity",
            "snippet",
            "advice",
            F.lit(False).alias("mitigated"),
        )
    )
