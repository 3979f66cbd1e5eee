"""Rules that detect upgrade risks in code, and the logic that selects which rules apply to an upgrade."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.collections import typed_literal
from lakewright.functions.versions import version_number
from lakewright.notebooks.search import Pattern
from lakewright.upgrade.runtimes import RUNTIMES, Runtimes, resolve_upgrade_versions

# Rule categories: has a config workaround, requires a code change, or blocks the upgrade.
BRIDGEABLE, CODE_CHANGE, HARD_BLOCKER = 1, 2, 3

# Bridge settings: temporary Spark configs that restore the legacy behaviour.
ANSI_BRIDGE = "spark.sql.ansi.enabled=false"
TIME_PARSER_BRIDGE = "spark.sql.legacy.timeParserPolicy=LEGACY"
NEGATIVE_SCALE_BRIDGE = "spark.sql.legacy.allowNegativeScaleOfDecimal=true"


@dataclass(frozen=True)
class Rule:
    """A case-sensitive regular expression that flags a line as an upgrade risk.

    ``since`` is the release that introduced the change, such as 'spark 3.3' or 'python 3.12'; a rule without it
    applies to every upgrade. If ``hints`` are given, every match must contain one of these lower-case substrings.
    """

    rule_id: str
    regex: str
    category: int
    severity: str
    advice: str
    since: str | None = None
    hints: Sequence[str] = ("",)
    bridge: str | None = None

    @cached_property
    def pattern(self) -> Pattern:
        """The search pattern used to match lines against this rule."""
        return Pattern(self.rule_id, self.regex, self.hints, ignore_case=False)


# Known breaking changes, in order: Spark SQL, the Python language, data libraries and the platform.
# Where a pattern allows any distance between its prefix and suffix, an atomic group commits to the first prefix match.
# Later ones cannot add matches, and backtracking through them all would take quadratic time on a long line.
RULES = (
    Rule(
        "ansi-cast",
        r"\bcast\s*\(|\A(?>.*?\bCAST\s*\().*\bAS\b",
        CODE_CHANGE,
        "Blocker",
        since="spark 3.3",
        hints=["cast"],
        bridge=ANSI_BRIDGE,
        advice="A malformed or oversized value will fail this cast. Where null is wanted, write try_cast.",
    ),
    Rule(
        "ansi-divide-zero",
        r"/\s*0\b|(?<![^,])(?>[^,]*?\bmod\s*\()[^,]++,\s*0\s*\)",
        CODE_CHANGE,
        "Blocker",
        since="spark 3.3",
        hints=["/", "mod"],
        bridge=ANSI_BRIDGE,
        advice="A zero divisor will fail the query. try_divide and try_mod give null instead.",
    ),
    Rule(
        "time-parser-legacy",
        r"\b(to_date|to_timestamp|from_unixtime|unix_timestamp)\s*\(",
        BRIDGEABLE,
        "Blocker",
        since="spark 3.0",
        hints=["to_date", "time"],
        bridge=TIME_PARSER_BRIDGE,
        advice="The parser has become strict. Check that the pattern describes the whole text.",
    ),
    Rule(
        "negative-scale-decimal",
        r"DECIMAL\s*\(\s*\d+\s*,\s*-\d+\s*\)",
        BRIDGEABLE,
        "Warning",
        since="spark 3.0",
        hints=["decimal"],
        bridge=NEGATIVE_SCALE_BRIDGE,
        advice="A scale below zero is refused. Declare scale 0 and round the value explicitly.",
    ),
    Rule(
        "interval-literal",
        r"""\bINTERVAL\s+['"]?\d""",
        CODE_CHANGE,
        "Warning",
        since="spark 3.2",
        hints=["interval"],
        advice="One literal can no longer mix months with days. Add two intervals instead.",
    ),
    Rule(
        "map-key-dup",
        r"\bmap(_from_arrays)?\s*\(",
        CODE_CHANGE,
        "Info",
        since="spark 3.0",
        hints=["map"],
        advice="Building a map fails on a repeated key. Make the keys distinct first.",
    ),
    Rule(
        "py-distutils",
        r"^\s*(import|from)\s+distutils",
        CODE_CHANGE,
        "Blocker",
        since="python 3.12",
        hints=["distutils"],
        advice="This module has left the standard library. See packaging, shutil and sysconfig.",
    ),
    Rule(
        "py-imp",
        r"^\s*import\s+imp\b",
        CODE_CHANGE,
        "Blocker",
        since="python 3.12",
        hints=["import"],
        advice="This module has left the standard library. Its functions live on in importlib.",
    ),
    Rule(
        "py-collections-abc",
        r"collections\.(Mapping|Iterable|Sequence|MutableMapping|Callable)\b",
        CODE_CHANGE,
        "Warning",
        since="python 3.10",
        hints=["collections."],
        advice="The abstract base classes are only found in collections.abc now.",
    ),
    Rule(
        "py-asyncio-coroutine",
        r"@asyncio\.coroutine",
        CODE_CHANGE,
        "Warning",
        since="python 3.11",
        hints=["@asyncio"],
        advice="The decorator is gone. Declare the function with async def and await its calls.",
    ),
    Rule(
        "pandas-append",
        r"\.append\s*\(",
        CODE_CHANGE,
        "Warning",
        since="spark 3.4",
        hints=[".append"],
        advice="Harmless on a list. A pandas frame or series needs pandas.concat.",
    ),
    Rule(
        "pandas-iteritems",
        r"\.iteritems\s*\(",
        CODE_CHANGE,
        "Blocker",
        since="spark 3.4",
        hints=[".iteritems"],
        advice="The method is now called items.",
    ),
    Rule(
        "pandas-pd-np",
        r"\bpd\.np\.",
        CODE_CHANGE,
        "Blocker",
        since="spark 3.4",
        hints=["pd.np."],
        advice="pandas no longer exposes NumPy; it needs an import of its own.",
    ),
    Rule(
        "numpy-aliases",
        r"\bnp\.(float|int|bool|object)\b",
        CODE_CHANGE,
        "Blocker",
        since="spark 3.4",
        hints=["np."],
        advice="Drop the np. prefix, or name a sized type such as np.float64.",
    ),
    Rule(
        "init-script-dbfs",
        r"\A(?>.*?dbfs:/).*\.(sh|bash)|init_scripts",
        CODE_CHANGE,
        "Blocker",
        hints=["dbfs:/", "init_scripts"],
        advice="Start-up scripts cannot be run from this store any more. Move and retest them.",
    ),
    Rule(
        "log4j1-config",
        r"log4j\.(properties|appender)",
        CODE_CHANGE,
        "Warning",
        hints=["log4j."],
        advice="Log4j 1 settings are ignored. Restate them in Log4j 2 syntax.",
    ),
    Rule(
        "dbfs-mount",
        r"""dbutils\.fs\.mount\s*\(|['"]/mnt/""",
        CODE_CHANGE,
        "Info",
        hints=[".mount", "/mnt/"],
        advice="The new cluster may not see this mount. An external location does not depend on one.",
    ),
    Rule(
        "delta-protocol-upgrade",
        r"enableDeletionVectors|delta\.columnMapping|\.saveAsTable\s*\(|\.write\b",
        CODE_CHANGE,
        "Blocker",
        hints=["deletionvectors", "columnmapping", ".saveastable", ".write"],
        advice="This write may raise the table's protocol and lock out older readers. Upgrade those first.",
    ),
    Rule(
        "sqlcontext",
        r"\bsqlContext\b|\bSQLContext\s*\(",
        CODE_CHANGE,
        "Warning",
        hints=["sqlcontext"],
        advice="Call the same method on the SparkSession.",
    ),
    Rule(
        "hive-metastore-ref",
        r"hive_metastore\.",
        CODE_CHANGE,
        "Info",
        hints=["hive_metastore."],
        advice="This still works, but ties the code to the legacy catalog. Plan to remap it.",
    ),
    Rule(
        "scala-cell",
        r"^\s*%scala\b",
        BRIDGEABLE,
        "Info",
        hints=["%scala"],
        advice="Run this cell, and the JARs that it uses, on the target runtime before the cutover.",
    ),
    Rule(
        "r-workload",
        r"^\s*%r\b|\blibrary\(SparkR\)|\bsparklyr\b",
        BRIDGEABLE,
        "Warning",
        hints=["%r", "sparkr", "sparklyr"],
        advice="Install the R packages that this needs on the target runtime before the cutover.",
    ),
)


def rules_to_array(rules: Sequence[Rule]) -> Column:
    """Convert the rules to a literal array of structs, preserving their order."""
    rows = []
    for rule in rules:
        component, _, release = (rule.since or "").partition(" ")
        rows.append(
            asdict(rule)
            | {
                "component": component,
                "release": [int(n) for n in release.split(".") if n],
            }
        )
    return typed_literal(
        rows,
        "array<struct<rule_id: string, category: int, severity: string, advice: string, bridge: string, "
        "component: string, release: array<bigint>>>",
    )


def applies(rule: Column) -> Column:
    """Return whether a rule applies to a row of :func:`resolve_upgrade_versions`.

    Both versions must be known, and the upgrade must cross the rule's release if it specifies one.
    """
    condition = rule["component"] == ""
    for component in ("spark", "python"):
        source, target = (
            version_number(F.col(f"{prefix}_{component}"))
            for prefix in ("source", "target")
        )
        condition |= (
            (rule["component"] == component)
            & (source < rule["release"])
            & (rule["release"] <= target)
        )
    return F.isnotnull("source_version") & F.isnotnull("target_version") & condition


def get_active_rules(
    workloads: DataFrame, rules: Sequence[Rule] = RULES, runtimes: Runtimes = RUNTIMES
) -> DataFrame:
    """Return one row per workload and applicable rule, omitting workloads that lack a source or target version."""
    active_rules = resolve_upgrade_versions(workloads, runtimes).select(
        "workload_id", F.inline(F.filter(rules_to_array(rules), applies))
    )
    return active_rules.select("workload_id", "rule_id", "category", "severity")
