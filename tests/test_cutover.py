"""Tests for cutover decisions and risks that need manual review. All workloads and their code are synthetic."""

from lakewright.parity.runs import split_sides
from lakewright.upgrade import cutover
from lakewright.upgrade.libraries import RELEASE_SCHEMA
from lakewright.upgrade.review import scan_review_risks
from tests.sample_notebooks import (
    make_notebook_source,
    make_notebooks_df,
    make_sql_cell,
)
from tests.support import assert_rows, make_df, read_json, collect_rows

UPGRADE_RUNTIMES = {"source_runtime": "9.1", "target_runtime": "15.4"}


def test_cutover_depends_on_code_libraries_readers_and_output_parity(
    spark, tmp_path, monkeypatch
):
    # workload_id -> (source code, pinned library, output tables, expected (verdict, parity, may_cut_over))
    cases = {
        1: ("x = 1", ("fine", "2"), ["same", "same", None], ("ready", "pass", True)),
        2: ("x = 1", ("fine", "1"), ["same"], ("ready_with_changes", "pass", True)),
        3: ("cast(x)", ("gone", "1"), ["same"], ("blocked", "pass", False)),
        4: (None, ("fine", "2"), ["changed", "absent"], ("ready", "fail", False)),
        5: (
            "x = 1",
            ("fine", "2"),
            ["same", "absent"],
            ("ready", "not_evaluated", False),
        ),
        6: ("x = 1", ("fine", "2"), ["same"], ("ready", "pass", False)),
        7: ("x = 1", ("fine", "2"), [], ("unknown", "not_evaluated", False)),
    }
    overrides = {6: {"tables_written": ["t", "u"]}, 7: {"target_runtime": "99.1"}}
    workload_rows = [
        {"workload_id": n, "tables_read": ["T", "u"]}
        | UPGRADE_RUNTIMES
        | overrides.get(n, {})
        for n in cases
    ]
    sources = (
        {
            "workload_id": n,
            "source_text": text,
            "outputs": [{"table_name": name} for name in tables],
        }
        for n, (text, _, tables, _) in cases.items()
    )
    pins = make_df(
        spark,
        "workload_id bigint, library string, pinned_release string",
        [(n, *cases[n][1]) for n in cases],
    )
    releases = make_df(
        spark,
        RELEASE_SCHEMA,
        [("fine", "1", None, "3.9"), ("fine", "2"), ("gone", "1", None, "3.9")],
    )
    output_rows = [
        ("same", "old", 1),
        ("same", "new", 1),
        ("changed", "old", 1),
        ("changed", "new", 2),
    ]
    input_dfs = make_notebooks_df(spark, *sources), make_df(
        spark, "workloads", workload_rows
    )
    outputs_df = make_df(spark, "output_rows", output_rows)

    monkeypatch.setattr(cutover, "SHOWN", 2)
    report = cutover.report_cutover(
        cutover.assess_cutover(*input_dfs, pins, releases, *split_sides(outputs_df)),
        str(tmp_path),
    )
    assert_rows(
        report.select("workload_id", "verdict", "parity", "may_cut_over"),
        [(n, *cases[n][3]) for n in cases],
    )

    records = {
        record["workload_id"]: record for record in read_json(tmp_path / "workloads")
    }
    assert (
        records[3]["findings"],
        records[3]["code_changes"],
        records[3]["hard_blockers"],
    ) == (1, 1, 1)
    assert [
        (finding["library"], finding["category"])
        for finding in records[3]["library_findings"]
    ] == [("gone", 3)]
    assert records[3]["bridge_settings"] == [
        {"setting": "spark.sql.ansi.enabled=false", "temporary": True}
    ]
    assert records[3]["upgrade_path"] == ["9.1", "10.4", "12.2", "13.3", "15.4"]
    assert (records[4]["failed_table_names"], records[4]["untested_table_names"]) == (
        ["changed"],
        ["absent"],
    )
    assert (records[6]["lagging_readers"], records[6]["lagging_reader_ids"]) == (
        6,
        [1, 2],
    )
    assert sorted(
        row["reader_id"] for row in read_json(tmp_path / "lagging_readers")
    ) == [1, 2, 3, 4, 5, 7]


def test_flags_risky_patterns_but_not_safe_equivalents(spark):
    cases = {
        "SELECT CAST(a AS DECIMAL(38, 2)) * rate": [
            "decimal-arithmetic",
            "decimal-overflow",
        ],
        'fare.cast("decimal(4,2)")': ["decimal-overflow"],
        "SELECT try_cast(a AS DECIMAL(9, 2))": [],
        "element_at(stops, 9), ELT(n, a)": ["index-out-of-range"],
        "try_element_at(stops, 9), name.split(',')[1]": [],
        "WHERE is_open = 'TRUE'": ["text-to-boolean"],
        "WHERE is_open = true": [],
        "WHERE day > '1500-01-01'": ["calendar-rebase"],
        "WHERE day > '1999-01-01'": [],
        "from_unixtime(seconds)": ["default-time-zone"],
        'spark.conf.set("spark.sql.ansi.strictIndexOperator", "false")': [
            "removed-setting"
        ],
        'spark.conf.set("spark.sql.execution.arrow.enabled", "true")': [],
        '"node_type_id": "r3.xlarge"': ["retired-instance-type"],
        '"node_type_id": "Standard_DS3_v2"': [],
        "# element_at(stops, 9)": [],
    }
    findings = scan_review_risks(
        make_notebooks_df(spark, *cases),
        make_df(spark, "workloads", [UPGRADE_RUNTIMES | {"workload_id": 1}]),
    )
    assert_rows(
        findings.select("snippet", "rule_id"),
        [(line, rule) for line, rules in cases.items() for rule in rules],
    )


def test_explicit_setting_mitigates_same_file_findings_and_bundles_are_scanned(spark):
    risky_code = "element_at(to_timestamp(texts), 1)"
    with_setting, commented_out = (
        make_notebook_source(make_sql_cell(f"{prefix}SET TIME ZONE 'UTC'"), risky_code)
        for prefix in ("", "-- ")
    )
    bundle = '{"cluster": {"node_type_id": "Standard_D3", "conf": {"spark.sql.legacy.avro.datetimeRebaseModeInRead": 1'
    workloads = make_df(
        spark,
        "workloads",
        [UPGRADE_RUNTIMES | {"workload_id": 1, "bundle_json": bundle}],
    )
    findings = scan_review_risks(
        make_notebooks_df(spark, with_setting, commented_out), workloads
    )
    expected = [
        *[(1, "default-time-zone", True), (1, "index-out-of-range", False)],
        *[(2, "default-time-zone", False), (2, "index-out-of-range", False)],
        *[(None, "retired-instance-type", False), (None, "removed-setting", False)],
    ]
    assert_rows(findings.select("notebook_id", "rule_id", "mitigated"), expected)
    assert (
        "Write spark.sql.avro.datetimeRebaseMode"
        in dict(collect_rows(findings, "rule_id", "advice"))["removed-setting"]
    )
