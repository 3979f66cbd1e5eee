"""Tests for upgrade rules, upgrade paths and workload ordering."""

import random
import re
import time

import pytest

from lakewright.upgrade import dependencies, libraries, readiness
from lakewright.upgrade.rules import (
    ANSI_BRIDGE,
    HARD_BLOCKER,
    RULES,
    TIME_PARSER_BRIDGE,
    Rule,
    get_active_rules,
)
from lakewright.upgrade.runtimes import plan_upgrade_paths
from lakewright.upgrade.waves import HIGH_FANOUT_THRESHOLD, assign_upgrade_waves
from tests.brute_force import upgrade as slow
from tests.sample_notebooks import make_notebooks_df
from tests.support import assert_rows, make_df, read_json, collect_rows

# For each rule, a synthetic line that triggers it and a similar line that does not.
RULE_EXAMPLES = {
    "ansi-cast": ("CAST(n AS INT)", "try_cast(n)"),
    "ansi-divide-zero": ("n / 0.5", "n / 01"),
    "time-parser-legacy": ("from_unixtime (n)", "my_to_date(n)"),
    "negative-scale-decimal": ("DECIMAL(9, -2)", "DECIMAL(9, 2)"),
    "interval-literal": ("INTERVAL '1' DAY", "interval 1 day"),
    "map-key-dup": ("map_from_arrays(k, v)", "flatmap(k)"),
    "py-distutils": ("  from distutils import core", "x; import distutils"),
    "py-imp": ("import imp", "import importlib"),
    "py-collections-abc": ("collections.Mapping", "collections.abc.Mapping"),
    "py-asyncio-coroutine": ("@asyncio.coroutine", "asyncio.coroutines"),
    "pandas-append": ("frame.append(row)", "frame.appended(row)"),
    "pandas-iteritems": ("frame.iteritems()", "iteritems(frame)"),
    "pandas-pd-np": ("pd.np.zeros", "gpd.np.zeros"),
    "numpy-aliases": ("np.float", "np.float64"),
    "init-script-dbfs": ("dbfs:/setup/start.sh", "dbfs:/data.csv"),
    "log4j1-config": ("log4j.properties", "log4j2.properties"),
    "dbfs-mount": ("read('/mnt/raw')", "read('/data/mnt/raw')"),
    "delta-protocol-upgrade": ("frame.write.save()", "frame.writeStream"),
    "sqlcontext": ("sqlContext.sql(q)", "sqlContexts"),
    "hive-metastore-ref": ("-- hive_metastore.a", "# hive_metastore.a"),
    "scala-cell": ("# MAGIC %scala", "%scalar"),
    "r-workload": ("library(SparkR)", "%run other"),
}


def create_workloads_df(spark, *runtime_pairs: tuple):
    """Create one workload per (source, target) runtime pair, with IDs starting at 1."""
    return make_df(
        spark,
        "workloads",
        [
            (workload_id, "name", *pair)
            for workload_id, pair in enumerate(runtime_pairs, start=1)
        ],
    )


def test_each_rule_matches_only_its_positive_example(spark):
    notebooks_df = make_notebooks_df(
        spark, *("\n".join(lines) for lines in RULE_EXAMPLES.values())
    )
    findings_df = readiness.scan_upgrade_risks(
        notebooks_df, create_workloads_df(spark, ("1.0", "99.0"))
    )
    assert list(RULE_EXAMPLES) == [rule.rule_id for rule in RULES]
    expected = [
        (notebook_id, 1, rule_id)
        for notebook_id, rule_id in enumerate(RULE_EXAMPLES, start=1)
    ]
    assert_rows(findings_df.select("notebook_id", "line_no", "rule_id"), expected)


def test_active_rules_are_filtered_by_upgrade_version_range(spark):
    workloads_df = create_workloads_df(
        spark,
        ("10.4.x-scala2.12", "15.4 LTS"),
        ("16.4", "9.1"),
        ("7.3", "17.3"),
        ("latest", "15.4"),
    )
    assert_rows(
        get_active_rules(workloads_df).groupBy("workload_id").count(),
        [(1, 16), (2, 8), (3, 22)],
    )


def test_readiness_summary_covers_all_verdicts_with_custom_rule(spark):
    custom_rule = Rule(
        "pinned",
        r"oldlib==1\b",
        HARD_BLOCKER,
        "Blocker",
        advice="There is no newer build.",
    )
    sources = {
        1: "to_date(x)\nx / 0\ncast(x)",
        2: "pip install oldlib==1",
        3: "x = 1",
        4: "cast(x)",
        5: "cast(x)",
    }
    notebooks_df = make_notebooks_df(
        spark,
        *(
            {"workload_id": workload_id, "source_text": text}
            for workload_id, text in sources.items()
        ),
    )
    workloads_df = create_workloads_df(spark, *[("7.3", "16.4")] * 3, (None, "16.4"))
    summary_df = readiness.summarize_readiness(
        notebooks_df, workloads_df, [*RULES, custom_rule]
    ).orderBy("workload_id")
    assert collect_rows(
        summary_df,
        "bridgeable",
        "code_changes",
        "hard_blockers",
        "verdict",
        "bridge_settings",
    ) == [
        (1, 2, 0, "ready_with_changes", [ANSI_BRIDGE, TIME_PARSER_BRIDGE]),
        (0, 0, 1, "blocked", []),
        (0, 0, 0, "ready", []),
        (0, 0, 0, "unknown", []),
    ]


def test_report_includes_advice_and_records_unreadable_files(spark, tmp_path):
    notebooks_df = make_notebooks_df(spark, "import imp", {"source_text": None})
    readiness.report_upgrade_risks(
        notebooks_df, create_workloads_df(spark, ("15.4", "16.4")), str(tmp_path)
    )
    assert [
        "importlib" in finding["advice"] for finding in read_json(tmp_path / "findings")
    ] == [True]
    assert [error["file_path"] for error in read_json(tmp_path / "errors")] == ["2.py"]


def test_large_upgrades_are_staged_through_intermediate_runtimes(spark):
    cases = {
        ("10.4", "16.4"): (6, 3, True, ["12.2", "13.3"]),
        ("12.2", "14.3"): (2, 2, True, ["13.3"]),
        ("5.5", "10.4"): (5, None, True, ["9.1"]),
        ("16.4", "20.0"): (4, None, True, []),
        ("14.3", "15.4"): (1, 0, False, []),
        ("15.4", "9.1"): (-6, -4, False, []),
        ("latest", "15.4"): (None, None, None, []),
    }
    plans_df = plan_upgrade_paths(create_workloads_df(spark, *cases))
    assert collect_rows(
        plans_df, "runtime_majors", "spark_minors", "needs_staging", "stops"
    ) == list(cases.values())


def test_impacted_readers_include_only_other_workloads_on_older_runtimes(spark):
    def make_workload(
        workload_id: int,
        source_runtime: str,
        target_runtime: str | None,
        tables_written: list | None = None,
    ) -> dict:
        tables = {"tables_read": ["T", "t", None], "tables_written": tables_written}
        return {
            "workload_id": workload_id,
            "source_runtime": source_runtime,
            "target_runtime": target_runtime,
            **tables,
        }

    workloads = [
        make_workload(1, "9.1", "10.4", ["t"]),
        make_workload(2, "9.1", None, ["t"]),
        make_workload(3, "10.4", "16.4"),
    ]
    assert collect_rows(
        dependencies.find_impacted_readers(make_df(spark, "workloads", workloads))
    ) == [(1, "t", 2, "9.1", "10.4")]


def generate_random_workloads(seed: int) -> list[dict]:
    """Generate many small, disjoint groups of workloads, each sharing a few tables, to cover all dependency patterns."""
    rng = random.Random(seed)

    def sample_tables(group_id: int) -> list | None:
        table_names = [
            f"{rng.choice('abcdefAB')}{group_id}"
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3]))
        ]
        return rng.choice([table_names, table_names, [*table_names, None], None])

    return [
        {
            "workload_id": n,
            "tables_read": sample_tables(n % 60),
            "tables_written": sample_tables(n % 60),
        }
        for n in range(-9, 500)
    ]


@pytest.mark.parametrize("crowded_above", [0, 1, HIGH_FANOUT_THRESHOLD])
def test_waves_are_independent_of_high_fanout_threshold(spark, crowded_above):
    workloads = generate_random_workloads(seed=3)
    expected = slow.upgrade_waves(workloads)
    assert {None, 0, 1, 2} <= {wave for _, _, wave, _ in expected}
    assert_rows(
        assign_upgrade_waves(make_df(spark, "workloads", workloads), crowded_above),
        expected,
    )


def test_cutover_groups_match_brute_force_on_random_workloads(spark, no_broadcast):
    workloads = generate_random_workloads(seed=4)
    groups_df = dependencies.assign_cutover_groups(
        make_df(spark, "workloads", workloads)
    )
    assert_rows(groups_df, slow.upgrade_cutover_groups(workloads))


def test_high_fanout_table_avoids_writer_reader_join_explosion(spark):
    workloads_df = spark.range(200_000).selectExpr(
        "id AS workload_id",
        "IF(id % 2 = 0, array('log'), NULL) AS tables_read",
        "IF(id % 2 = 1, array('log'), NULL) AS tables_written",
    )
    wave_counts_df = (
        assign_upgrade_waves(workloads_df).groupBy("direct_readers", "wave").count()
    )
    assert_rows(wave_counts_df, [(0, 0, 100_000), (100_000, 1, 100_000)])
    assert collect_rows(
        dependencies.assign_cutover_groups(workloads_df)
        .select("group_id", "group_size")
        .distinct()
    ) == [(0, 200_000)]


def collect_findings(spark, lines: list[str]) -> set[tuple]:
    workload = {"workload_id": 1, "source_runtime": "7.3", "target_runtime": "16.4"}
    findings_df = readiness.scan_upgrade_risks(
        make_notebooks_df(spark, "\n".join(lines)),
        make_df(spark, "workloads", [workload]),
    )
    return set(collect_rows(findings_df, "line_no", "rule_id"))


def test_linear_time_rules_match_naive_regexes(spark):
    naive_patterns = {
        "ansi-cast": r"\bcast\s*\(|\bCAST\s*\(.*\bAS\b",
        "ansi-divide-zero": r"/\s*0\b|\bmod\s*\([^,]+,\s*0\s*\)",
        "init-script-dbfs": r"dbfs:/.*\.(sh|bash)|init_scripts",
    }
    rng = random.Random(1)
    tokens = [
        "CAST(",
        " AS ",
        "AS",
        "mod (",
        ",",
        ", 0)",
        "x",
        " ",
        "dbfs:/",
        ".sh",
        ".",
    ]
    lines = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(3000)]
    expected = {
        (n, rule_id)
        for n, line in enumerate(lines, 1)
        for rule_id in naive_patterns
        if re.search(naive_patterns[rule_id], line)
    }
    assert collect_findings(spark, lines) == expected


def test_scans_two_megabyte_lines_within_time_limit(spark):
    long_lines = [prefix * 250_000 for prefix in ("dbfs:/a ", "CAST(x) ", "mod(x) +")]
    start_time = time.monotonic()
    assert collect_findings(spark, [*long_lines, long_lines[0] + ".sh"]) == {
        (4, "init-script-dbfs")
    }
    assert time.monotonic() - start_time < 60


def test_parses_pins_from_requirements_and_pip_commands(spark):
    text = "A_b==1.0 # c==2\n# d==3\ne[x] == 2.0rc1; python_version<'4'\nf>=1\ng==1.*\n%pip install -U 'h==4' i j==5"
    pins_df = libraries.parse_pins(
        make_df(
            spark, "workload_id int, text string", [(1, text), (1, text), (2, None)]
        )
    )
    assert_rows(
        pins_df, [(1, "a-b", "1.0"), (1, "e", "2.0rc1"), (1, "h", "4"), (1, "j", "5")]
    )


def test_pin_without_compatible_release_blocks_workload(spark, tmp_path):
    target_runtimes = {1: "13.3", 2: "16.4", 3: "99.1"}
    workloads_df = make_df(
        spark,
        "workloads",
        [
            {"workload_id": n, "target_runtime": runtime}
            for n, runtime in target_runtimes.items()
        ],
    )
    release_rows = [
        ("a", "1.2", "3.6", "3.9"),
        ("a", "1.9", None, "3.10"),
        ("A", "1.10", "3.9", "3.11"),
        ("b", "2", "3.9"),
    ]
    requirements_df = make_df(
        spark,
        "workload_id bigint, text string",
        [(n, "a==1.2\nb==2") for n in (1, 2, 3, 4, None)],
    )
    releases_df = make_df(spark, libraries.RELEASE_SCHEMA, release_rows)
    compatibility_df = libraries.report_library_blockers(
        requirements_df, releases_df, workloads_df, f"{tmp_path}/out"
    )
    expected = [
        (1, "a", "3.10", "repin", "1.10", False),
        (1, "b", "3.10", "compatible", None, False),
        (2, "a", "3.12", "blocked", None, True),
        (2, "b", "3.12", "compatible", None, True),
        *((3, library, None, "unknown", None, False) for library in "ab"),
    ]
    assert_rows(compatibility_df.drop("pinned_release"), expected)
    [finding] = read_json(tmp_path / "out")
    assert (finding["workload_id"], finding["category"], finding["severity"]) == (
        2,
        HARD_BLOCKER,
        "Blocker",
    )
